SELECT id, coalesce(
    list({'category': category, 'keyword': keyword, 'severity': severity}
         ORDER BY category_number, entry_number) FILTER (keyword IS NOT NULL),
    []) AS threat_matches
FROM texts LEFT JOIN configured_entries ON contains(lower(content), lower(keyword))
GROUP BY id
