SELECT DISTINCT id, source, category, pattern AS keyword, severity
FROM (SELECT id, source, lower(content) AS lowered FROM texts)
JOIN (SELECT *, lower(pattern) AS needle FROM watchlist WHERE pattern <> '')
  ON contains(lowered, needle)
