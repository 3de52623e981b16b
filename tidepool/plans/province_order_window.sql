-- province_order_window: DuckDB statement of the same result, over the input tables as views.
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
), shop AS (
    SELECT *, data->>'$.id' AS id FROM ch WHERE database = 'shop'
), provinces AS (
    SELECT data->>'$.id' AS id, data->>'$.name' AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY data->>'$.id' ORDER BY ts DESC, partition DESC, "offset" DESC) AS last
        FROM ch WHERE tbl = 'base_province' AND type IN ('insert', 'update', 'bootstrap-insert', 'delete'))
    WHERE last = 1 AND type <> 'delete'
), orders AS (
    SELECT data->>'$.province_id' AS province_id, TRY_CAST(data->>'$.total_amount' AS DECIMAL(18, 2)) AS amount,
           floor(epoch(try_strptime(data->>'$.create_time', '%Y-%m-%d %H:%M:%S')) / 10) * 10 AS s FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, partition DESC, "offset" DESC) AS last
        FROM shop WHERE tbl = 'order_info' AND type = 'insert' AND id IS NOT NULL)
    WHERE last = 1
)
SELECT strftime(make_timestamp(CAST(s * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(CAST((s + 10) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS edt,
       province_id, any_value(name) AS province_name, count(*) AS order_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS order_amount
FROM orders LEFT JOIN provinces ON province_id = id WHERE s IS NOT NULL GROUP BY s, province_id
