SELECT id, keyword, regexp_matches(
    lower(content), '(^|[^\pL\pN])\Q' || lower(keyword) || '\E([^\pL\pN]|$)') AS whole_word
FROM keyword_hits
