SELECT id, source, author, article_url, title, short_description, created_at_utc, tags, content
FROM (
    SELECT * FROM texts
    UNION ALL BY NAME
    SELECT *, collected_at AS delivered_at, true AS is_landed FROM last_deliveries
    UNION ALL BY NAME
    SELECT file_documents.*, make_timestamp(epoch_us(written_at)) AS delivered_at, false AS is_landed
    FROM file_documents JOIN raw_files USING (file_id)
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST, is_landed DESC) = 1
