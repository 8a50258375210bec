-- The notions that the statements of the queries share. All times are naive UTC timestamps.
WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at_utc)) AS created_at_utc) FROM text_table
),
entries AS (
    SELECT DISTINCT category, pattern AS keyword, severity FROM threat_mapping WHERE pattern <> ''
),
keywords AS (SELECT DISTINCT keyword FROM entries),
matches AS (
    SELECT texts.*, created_at_utc::DATE AS event_date, entries.*
    FROM texts JOIN entries ON contains(lower(content), lower(keyword))
),
keyword_hits AS (
    SELECT * FROM texts JOIN keywords ON contains(lower(content), lower(keyword))
),
judged_texts AS (SELECT *, id IN (SELECT id FROM matches) AS flagged FROM texts),

revisions AS (
    SELECT revision, make_timestamp(epoch_us(saved_at)) AS saved_at, try_cast(body AS JSON) AS config
    FROM mapping_files
    WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
      AND len([x FOR x IN json_type(try_cast(body AS JSON), '$.*') IF x <> 'ARRAY']) = 0
      AND len([x FOR x IN json_type(try_cast(body AS JSON), '$.*[*]') IF x <> 'OBJECT']) = 0
),
revision_entries AS (
    SELECT revision, category_number, entry_number, category,
           entry ->> 'pattern' AS keyword, entry ->> 'severity' AS severity
    FROM (
        SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_number
        FROM (
            SELECT revision, unnest(json_keys(config)) AS category,
                   generate_subscripts(json_keys(config), 1) AS category_number,
                   json_extract(unnest(json_extract(config, '$.*')), '$[*]') AS listed
            FROM revisions
        )
    )
    WHERE (entry ->> 'pattern') <> ''
),
configured_entries AS (
    SELECT * FROM revision_entries WHERE revision = (SELECT max(revision) FROM revisions)
),

api_articles AS (
    SELECT * FROM (
        SELECT fetch_id, crawl_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
               unnest(items) AS item, generate_subscripts(items, 1) AS item_position
        FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS items FROM api_pages)
        WHERE status = 200
    )
    WHERE (item ->> 'type_of') = 'article'
),
forum_posts AS (
    SELECT fetch_id, channel, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           unnest(json_extract(try_cast(body AS JSON), '$.data.children[*].data')) AS item
    FROM forum_pages
    WHERE status = 200
),
payload_items AS (
    SELECT 'api_example' AS source, fetched_at::DATE AS fetch_date, item FROM api_articles
    UNION ALL
    SELECT 'forum_example', fetched_at::DATE, item FROM forum_posts
),

readable_files AS (
    SELECT file_id, make_timestamp(epoch_us(written_at)) AS written_at,
           json_extract(try_cast(body AS JSON), '$[*]') AS items
    FROM raw_files
    WHERE json_type(try_cast(body AS JSON)) = 'ARRAY'
      AND len([x FOR x IN json_type(try_cast(body AS JSON), '$[*]') IF x <> 'OBJECT']) = 0
),
file_records AS (
    SELECT written_at, file_id, item_position, item ->> 'id' AS id, item ->> 'source' AS source,
           item ->> 'author' AS author, item ->> 'article_url' AS article_url,
           item ->> 'title' AS title, item ->> 'short_description' AS short_description,
           item ->> 'created_at_utc' AS created_at_utc, (item -> 'tags')::VARCHAR[] AS tags,
           item ->> 'content' AS content
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_position
        FROM readable_files
    )
),

-- Every readable time text of the records, with the instant that it stands for.
instants AS (
    SELECT created_at_utc, make_timestamp(epoch_us(try_cast(
        regexp_replace(created_at_utc, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))) AS instant
    FROM (SELECT created_at_utc FROM raw_records UNION SELECT created_at_utc FROM file_records)
    WHERE regexp_full_match(
        created_at_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
),
file_documents AS (
    SELECT id, source, author, article_url, title, short_description, instant AS created_at_utc,
           tags, content, file_id
    FROM file_records LEFT JOIN instants USING (created_at_utc)
    WHERE id IS NOT NULL AND content IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY written_at DESC, file_id DESC, item_position DESC) = 1
),
landed AS (
    SELECT DISTINCT record_id, make_timestamp(epoch_us(collected_at)) AS collected_at, id, source,
           author, article_url, title, short_description, instant AS created_at_utc, tags, content,
           raw_records.created_at_utc AS time_text
    FROM raw_records LEFT JOIN instants USING (created_at_utc)
),
deliveries AS (
    SELECT * EXCLUDE (time_text) FROM landed WHERE id IS NOT NULL AND content IS NOT NULL
),
last_deliveries AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, record_id DESC) = 1
)
