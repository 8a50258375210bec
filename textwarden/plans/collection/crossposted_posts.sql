SELECT 'forum_example__' || (item ->> 'id') AS id, list_sort(list(DISTINCT channel)) AS channels,
       count(*) AS listings, first(channel ORDER BY fetched_at, fetch_id) AS first_channel,
       min(fetched_at) AS first_listed_at
FROM forum_posts
WHERE (item ->> 'id') IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT channel) > 1
