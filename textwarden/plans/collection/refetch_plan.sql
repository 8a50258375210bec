SELECT kind, crawl_id, target, count(*) AS attempts,
       last(status ORDER BY fetched_at, fetch_id) AS last_status,
       make_timestamp(epoch_us(max(fetched_at))) AS last_tried_at
FROM (
    SELECT 'api_listing' AS kind, page_num::VARCHAR AS target, *,
           json_type(try_cast(body AS JSON)) = 'ARRAY' AS usable
    FROM api_pages
    UNION ALL BY NAME
    SELECT 'forum_listing' AS kind, after_cursor AS target, *,
           json_type(try_cast(body AS JSON), '$.data.children') = 'ARRAY' AS usable
    FROM forum_pages
    UNION ALL BY NAME
    SELECT 'blog_archive' AS kind, for_date::VARCHAR AS target, *,
           regexp_matches(html, '<(?i:div)[^>]*\s(?i:id)\s*=\s*["'']?content["''\s>]') AS usable
    FROM blog_pages
    UNION ALL BY NAME
    SELECT 'article' AS kind, url AS target, *, html IS NOT NULL AS usable FROM article_pages
)
GROUP BY kind, crawl_id, target
HAVING count(*) FILTER (status = 404 OR (status = 200 AND usable)) = 0
