-- order_refund_detail: DuckDB statement of the same result, over the input tables as views.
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
), refunds AS (
    SELECT * FROM ch WHERE tbl = 'order_refund_info' AND type = 'insert'
), orders AS (
    SELECT data->>'$.id' AS oid, data->>'$.province_id' AS province_id FROM ch
    WHERE tbl = 'order_info' AND type = 'update' AND data->>'$.order_status' = '1005' AND old->>'$.order_status' IS NOT NULL
), refund_detail AS (
    SELECT r.data->>'$.id' AS id, r.data->>'$.user_id' AS user_id, r.data->>'$.order_id' AS order_id,
           r.data->>'$.sku_id' AS sku_id, o.province_id, strftime(try_strptime(r.data->>'$.create_time', '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id,
           r.data->>'$.create_time' AS create_time, r.data->>'$.refund_type' AS refund_type_code,
           t.dic_name AS refund_type_name, r.data->>'$.refund_reason_type' AS refund_reason_type_code,
           s.dic_name AS refund_reason_type_name, r.data->>'$.refund_reason_txt' AS refund_reason_txt,
           TRY_CAST(r.data->>'$.refund_num' AS INTEGER) AS refund_num,
           TRY_CAST(r.data->>'$.refund_amount' AS DECIMAL(18,2)) AS refund_amount, r.ts
    FROM refunds r JOIN orders o ON r.data->>'$.order_id' = o.oid
    JOIN base_dic t ON t.dic_code = r.data->>'$.refund_type'
    JOIN base_dic s ON s.dic_code = r.data->>'$.refund_reason_type'
)
SELECT * FROM refund_detail
