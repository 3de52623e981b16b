-- business_table_snapshot: DuckDB statement of the same result, over the input tables as views.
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
)
SELECT database, tbl AS "table", id, json_transform(data, '"MAP(VARCHAR, VARCHAR)"') AS row, ts AS last_ts FROM (
    SELECT *, data->>'$.id' AS id,
           row_number() OVER (PARTITION BY database, tbl, data->>'$.id' ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn
    FROM ch WHERE type IN ('insert', 'update', 'bootstrap-insert', 'delete') AND data->>'$.id' IS NOT NULL)
WHERE rn = 1 AND type <> 'delete'
