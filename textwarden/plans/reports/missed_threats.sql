SELECT id, source, author, title, make_timestamp(epoch_us(reviewed_at)) AS reviewed_at
FROM judged_texts
JOIN (
    SELECT * FROM review_labels WHERE is_threat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
) USING (id)
WHERE is_threat AND NOT flagged
