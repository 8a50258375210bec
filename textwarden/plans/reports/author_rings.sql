WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT DISTINCT author, lower(unnest(tags)) AS tag
        FROM judged_texts WHERE flagged AND author IS NOT NULL
    )
    WHERE tag <> '' QUALIFY count(*) OVER (PARTITION BY tag) <= 5
),
links AS (SELECT a.author, b.author AS other FROM uses a JOIN uses b USING (tag)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.author, links.other FROM reach JOIN links ON reach.other = links.author
)
SELECT author, min(other) AS ring_id, count(*) AS ring_size
FROM reach
GROUP BY author
HAVING count(*) > 1
