SELECT fetched_at::DATE AS fetch_date, channel,
       CASE WHEN coalesce(item ->> 'selftext', '') = '' THEN 'missing_text'
            WHEN coalesce(seconds, 0) = 0 THEN 'missing_time'
            WHEN floor(epoch(fetched_at) / 86400) - floor(seconds / 86400) > 5 THEN 'too_old'
            ELSE 'kept' END AS outcome,
       count(*) AS posts, count(*) FILTER ((item ->> 'id') IS NULL) AS without_id
FROM (SELECT *, (item ->> 'created_utc')::DOUBLE AS seconds FROM forum_posts)
GROUP BY ALL
