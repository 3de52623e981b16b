-- order_lifecycle: DuckDB statement of the same result, over the input tables as views.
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
), info AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, partition DESC, "offset" DESC) AS last,
           row_number() OVER (PARTITION BY id, data->>'$.order_status' ORDER BY ts, partition, "offset") AS first
    FROM shop WHERE tbl = 'order_info' AND type IN ('insert', 'update') AND id IS NOT NULL
), money AS (
    SELECT data->>'$.order_id' AS order_id, tbl, TRY_CAST(data->>'$.total_amount' AS DECIMAL(18, 2)) AS amount FROM (
        SELECT *, row_number() OVER (PARTITION BY tbl, id ORDER BY ts DESC, partition DESC, "offset" DESC) AS last
        FROM shop WHERE type IN ('insert', 'update') AND id IS NOT NULL
          AND (tbl = 'payment_info' AND data->>'$.payment_status' = '1602'
               OR tbl = 'refund_payment' AND data->>'$.refund_status' = '0702'))
    WHERE last = 1
), sums AS (
    SELECT order_id, sum(amount) FILTER (tbl = 'payment_info') AS paid, sum(amount) FILTER (tbl = 'refund_payment') AS refunded
    FROM money GROUP BY order_id
), times AS (
    SELECT id,
           max(data->>'$.operate_time') FILTER (data->>'$.order_status' = '1002') AS paid_time,
           max(data->>'$.operate_time') FILTER (data->>'$.order_status' = '1003') AS cancel_time,
           max(data->>'$.operate_time') FILTER (data->>'$.order_status' = '1004') AS finish_time,
           max(data->>'$.operate_time') FILTER (data->>'$.order_status' = '1005') AS refund_request_time,
           max(data->>'$.operate_time') FILTER (data->>'$.order_status' = '1006') AS refund_time
    FROM info WHERE first = 1 GROUP BY id
)
SELECT i.id AS order_id, data->>'$.user_id' AS user_id, data->>'$.province_id' AS province_id,
       data->>'$.order_status' AS order_status, TRY_CAST(data->>'$.total_amount' AS DECIMAL(18, 2)) AS total_amount,
       data->>'$.create_time' AS create_time, paid_time, cancel_time, finish_time, refund_request_time, refund_time,
       CAST(coalesce(paid, 0) AS DECIMAL(28, 2)) AS paid_amount, CAST(coalesce(refunded, 0) AS DECIMAL(28, 2)) AS refunded_amount
FROM info i JOIN times t ON i.id = t.id LEFT JOIN sums s ON i.id = s.order_id WHERE i.last = 1
