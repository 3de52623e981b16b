-- refund_payment_success: DuckDB statement of the same result, over the input tables as views.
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
), rp AS (
    SELECT * FROM ch WHERE tbl = 'refund_payment' AND data->>'$.refund_status' = '0702'
), orders AS (
    SELECT data->>'$.id' AS oid, data->>'$.user_id' AS user_id, data->>'$.province_id' AS province_id FROM ch
    WHERE tbl = 'order_info' AND type = 'update' AND data->>'$.order_status' = '1006' AND old->>'$.order_status' IS NOT NULL
), refunds AS (
    SELECT data->>'$.order_id' AS roid, data->>'$.sku_id' AS rsku, TRY_CAST(data->>'$.refund_num' AS INTEGER) AS refund_num
    FROM ch WHERE tbl = 'order_refund_info'
)
SELECT p.data->>'$.id' AS id, o.user_id, p.data->>'$.order_id' AS order_id, p.data->>'$.sku_id' AS sku_id,
       o.province_id, p.data->>'$.payment_type' AS payment_type_code, b.dic_name AS payment_type_name,
       strftime(try_strptime(p.data->>'$.callback_time', '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, p.data->>'$.callback_time' AS callback_time,
       r.refund_num, TRY_CAST(p.data->>'$.total_amount' AS DECIMAL(18,2)) AS refund_amount, p.ts
FROM rp p JOIN orders o ON p.data->>'$.order_id' = o.oid
JOIN refunds r ON p.data->>'$.order_id' = r.roid AND p.data->>'$.sku_id' = r.rsku
JOIN base_dic b ON b.dic_code = p.data->>'$.payment_type'
