-- dimension_sync: DuckDB statement of the same result, over the input tables as views.
WITH once AS (
    SELECT partition, "offset", value FROM (
        SELECT partition, "offset", value,
               row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS rn
        FROM db_change_records WHERE value IS NOT NULL) WHERE rn = 1
), valid AS (
    SELECT partition, "offset", value FROM once WHERE json_valid(value)
), ch AS (
    SELECT partition, "offset", value->>'$.database' AS database, value->>'$.table' AS tbl,
           value->>'$.type' AS type, TRY_CAST(value->>'$.ts' AS BIGINT) AS ts,
           json_extract(value, '$.data') AS data, json_extract(value, '$.old') AS old
    FROM valid
),rec AS (
    SELECT partition, "offset", value FROM config_changes WHERE value IS NOT NULL AND json_valid(value)
), parsed AS (
    SELECT partition, "offset", value->>'$.op' AS op, TRY_CAST(value->>'$.ts_ms' AS BIGINT) AS ts_ms,
           json_extract(value, '$.before') AS b, json_extract(value, '$.after') AS a
    FROM rec
), keyed AS (
    SELECT *, CASE WHEN op = 'd' THEN b->>'$.source_table' ELSE a->>'$.source_table' END AS source_table FROM parsed
), cfg AS (
    SELECT source_table, ts_ms AS valid_from,
           lead(ts_ms) OVER (PARTITION BY source_table ORDER BY ts_ms, "offset") AS valid_to, op, a
    FROM keyed
), routed AS (
    SELECT c.partition, c."offset", c.ts, l.a->>'$.sink_table' AS sink_table, c.data,
           coalesce(l.a->>'$.sink_pk', 'id') AS pk_col, l.a->>'$.sink_columns' AS cols
    FROM ch c JOIN cfg l ON c.tbl = l.source_table AND l.op <> 'd' AND l.valid_from <= c.ts * 1000
         AND (l.valid_to IS NULL OR c.ts * 1000 < l.valid_to)
    WHERE c.type IN ('insert', 'update', 'bootstrap-insert')
), exploded AS (
    SELECT partition, "offset", ts, sink_table, json_extract_string(data, '$."' || pk_col || '"') AS pk,
           trim(unnest(string_split(cols, ','))) AS col, data
    FROM routed
), vals AS (
    SELECT DISTINCT partition, "offset", ts, sink_table, pk, col,
           json_extract_string(data, '$."' || col || '"') AS value
    FROM exploded WHERE col <> ''
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sink_table, pk, col ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn
        FROM vals) WHERE rn = 1
)
SELECT sink_table, pk, map_from_entries(list({'k': col, 'v': value})) AS columns FROM last GROUP BY sink_table, pk
