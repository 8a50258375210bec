SELECT source, min_length, count(*) FILTER (size > min_length) AS kept,
       count(*) FILTER (size <= min_length) AS dropped,
       count(*) FILTER (flagged AND size > min_length) AS flagged_kept,
       count(*) FILTER (flagged AND size <= min_length) AS flagged_dropped
FROM (
    SELECT source, flagged, length(content) AS size, unnest([0, 25, 50, 100, 200, 500]) AS min_length
    FROM judged_texts
)
GROUP BY source, min_length
