SELECT 'forum_example__' || coalesce(item ->> 'id', '0') AS id,
       'forum_example' AS source,
       nullif(item ->> 'author', '') AS author,
       item ->> 'permalink' AS article_url,
       item ->> 'title' AS title,
       NULL::VARCHAR AS short_description,
       make_timestamp(round((item ->> 'created_utc')::DOUBLE * 1e6)::BIGINT) AS created_at_utc,
       [channel] AS tags,
       item ->> 'selftext' AS content
FROM forum_posts
WHERE content <> '' AND (item ->> 'created_utc')::DOUBLE <> 0
  AND fetched_at::DATE - created_at_utc::DATE <= 5
