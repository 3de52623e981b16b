-- business_table_history: DuckDB statement of the same result, over the input tables as views.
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
), seconds AS (
    SELECT * FROM (
        SELECT database, tbl, data->>'$.id' AS id, ts, type = 'delete' AS gone,
               CASE WHEN type <> 'delete' THEN CAST(data AS VARCHAR) END AS state, data,
               row_number() OVER (PARTITION BY database, tbl, data->>'$.id', ts ORDER BY partition DESC, "offset" DESC) AS rn
        FROM ch WHERE type IN ('insert', 'update', 'bootstrap-insert', 'delete') AND data->>'$.id' IS NOT NULL AND ts IS NOT NULL)
    WHERE rn = 1
), starts AS (
    SELECT * FROM (
        SELECT *, lag(state) OVER (PARTITION BY database, tbl, id ORDER BY ts) AS before FROM seconds)
    WHERE state IS DISTINCT FROM before
), spans AS (
    SELECT *, lead(ts) OVER (PARTITION BY database, tbl, id ORDER BY ts) AS valid_to FROM starts
)
SELECT database, tbl AS "table", id, ts AS valid_from, valid_to, json_transform(data, '"MAP(VARCHAR, VARCHAR)"') AS row
FROM spans WHERE NOT gone
