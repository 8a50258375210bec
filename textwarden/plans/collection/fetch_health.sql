WITH requests AS (
    SELECT 'api_example' AS source, crawl_id, fetched_at, attempt, status = 200 AS good
    FROM api_pages
    UNION ALL SELECT 'forum_example', crawl_id, fetched_at, attempt, status = 200 FROM forum_pages
    UNION ALL
    SELECT 'blog_example', crawl_id, fetched_at, attempt, status IN (200, 404) FROM blog_pages
)
SELECT source, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS fetches,
       count(DISTINCT crawl_id) AS crawls, count(*) FILTER (good) AS succeeded,
       count(*) FILTER (good IS NULL) AS timeouts, count(*) FILTER (NOT good) AS errors,
       count(*) FILTER (attempt > 0) AS retries,
       count(*) FILTER (good IS NOT TRUE AND attempt >= 2) AS gave_up
FROM requests
GROUP BY ALL
