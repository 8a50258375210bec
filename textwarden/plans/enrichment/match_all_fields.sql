SELECT * FROM (
    SELECT id, category, keyword, severity,
           contains(lower(title), lower(keyword)) IS TRUE AS in_title,
           contains(lower(short_description), lower(keyword)) IS TRUE AS in_description,
           (len([x FOR x IN tags IF contains(lower(x), lower(keyword))]) > 0) IS TRUE AS in_tags,
           contains(lower(content), lower(keyword)) AS in_content
    FROM (SELECT *, unnest((SELECT list(entries) FROM entries), recursive := true) FROM texts)
)
WHERE in_title OR in_description OR in_tags OR in_content
