SELECT source, fetch_date, attribute, count(*) AS item_count,
       count(*) FILTER (NOT json_exists(item, attribute)) AS missing_count,
       count(*) FILTER (
           json_type(item, attribute) = 'NULL'
           OR json_extract(item, attribute)::VARCHAR IN ('false', '0', '0.0', '""', '[]', '{}')
       ) AS empty_count
FROM (
    SELECT *, unnest(CASE source
        WHEN 'api_example'
        THEN ['id', 'url', 'title', 'description', 'published_at', 'tag_list', 'user']
        ELSE ['created_utc', 'author', 'title', 'id', 'permalink'] END) AS attribute
    FROM payload_items
)
GROUP BY ALL
