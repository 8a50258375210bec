SELECT * FROM (
    SELECT record_id, unnest([
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN source IS NULL THEN 'missing_source' END,
        CASE WHEN content IS NULL THEN 'missing_content' END,
        CASE WHEN time_text IS NULL THEN 'missing_time' END,
        CASE WHEN coalesce(article_url, '') = '' THEN 'missing_url' END,
        CASE WHEN NOT starts_with(id, source || '__') OR length(id) <= length(source) + 2
             THEN 'bad_id' END,
        CASE WHEN ends_with(id, '__0') THEN 'placeholder_id' END,
        CASE WHEN content = '' OR length(content) <= 50 AND source IN ('api_example', 'blog_example')
             THEN 'short_content' END,
        CASE WHEN time_text IS NOT NULL AND created_at_utc IS NULL THEN 'bad_time' END,
        CASE WHEN created_at_utc > collected_at THEN 'future_time' END
    ]) AS check_name, source
    FROM landed
)
WHERE check_name IS NOT NULL
