SELECT id, last(url ORDER BY fetched_at, fetch_id, item_position) AS url,
       min(fetched_at) AS first_listed_at, count(*) AS listings
FROM (SELECT *, 'api_example__' || (item ->> 'id') AS id, item ->> 'url' AS url FROM api_articles)
WHERE id IS NOT NULL AND url <> '' AND id NOT IN (SELECT id FROM texts)
GROUP BY id
