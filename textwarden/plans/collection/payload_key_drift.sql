WITH sources AS (
    SELECT source, count(*) AS items, min(fetch_date) AS since, max(fetch_date) AS until
    FROM payload_items GROUP BY ALL
),
fields AS (
    SELECT source, field_name, count(*) AS item_count,
           min(fetch_date) AS first_date, max(fetch_date) AS last_date
    FROM (SELECT *, unnest(json_keys(item)) AS field_name FROM payload_items) GROUP BY ALL
)
SELECT source, field_name, item_count, item_count / items AS share, first_date, last_date,
       first_date > since AS appeared, last_date < until AS vanished
FROM fields JOIN sources USING (source)
