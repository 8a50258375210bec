SELECT file_id, file_name, file_id NOT IN (SELECT file_id FROM readable_files) AS corrupt,
       count(item_position) AS record_count,
       count(id) FILTER (content IS NOT NULL) AS usable_count,
       count(DISTINCT id) FILTER (content IS NOT NULL) AS distinct_ids
FROM raw_files LEFT JOIN file_records USING (file_id)
GROUP BY file_id, file_name
