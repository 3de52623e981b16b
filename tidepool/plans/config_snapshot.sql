-- config_snapshot: DuckDB statement of the same result, over the input tables as views.
WITH rec AS (
    SELECT partition, "offset", value FROM config_changes WHERE value IS NOT NULL AND json_valid(value)
), parsed AS (
    SELECT partition, "offset", value->>'$.op' AS op, TRY_CAST(value->>'$.ts_ms' AS BIGINT) AS ts_ms,
           json_extract(value, '$.before') AS b, json_extract(value, '$.after') AS a
    FROM rec
), keyed AS (
    SELECT *, CASE WHEN op = 'd' THEN b->>'$.source_table' ELSE a->>'$.source_table' END AS source_table FROM parsed
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY ts_ms DESC, "offset" DESC) AS rn FROM keyed)
    WHERE rn = 1
)
SELECT source_table, a->>'$.sink_table' AS sink_table, a->>'$.sink_columns' AS sink_columns,
       a->>'$.sink_pk' AS sink_pk, a->>'$.sink_extend' AS sink_extend
FROM latest WHERE op <> 'd'
