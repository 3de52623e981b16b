-- word_count: DuckDB statement of the same result, over the input tables as views.
WITH lines AS (
    SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
), pieces AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS ws
    FROM lines
)
SELECT word, count(*) AS count FROM (SELECT unnest(ws) AS word FROM pieces) GROUP BY word
