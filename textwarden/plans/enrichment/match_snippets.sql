WITH gaps AS (
    SELECT id, keyword, content, length(lower(keyword)) AS width, len(pieces) AS pieces_count,
           length(unnest(pieces)) AS gap, generate_subscripts(pieces, 1)::INT AS occurrence
    FROM (SELECT *, string_split(lower(content), lower(keyword)) AS pieces FROM keyword_hits)
),
located AS (
    SELECT *, (sum(gap + width) OVER (PARTITION BY id, keyword ORDER BY occurrence) - width + 1)::INT
              AS start_position
    FROM gaps WHERE occurrence < pieces_count
)
SELECT id, keyword, occurrence, start_position,
       content[greatest(start_position - 40, 1) : start_position + width + 39] AS snippet
FROM located
