-- order_cancel_detail: DuckDB statement of the same result, over the input tables as views.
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
), detail AS (
    SELECT data->>'$.id' AS id, data->>'$.order_id' AS order_id, data->>'$.sku_id' AS sku_id, data->>'$.sku_name' AS sku_name, TRY_CAST(data->>'$.order_price' AS DECIMAL(18,2)) AS order_price,
           TRY_CAST(data->>'$.sku_num' AS INTEGER) AS sku_num, data->>'$.create_time' AS create_time, data->>'$.source_id' AS source_id,
           data->>'$.source_type' AS source_type_id, TRY_CAST(data->>'$.split_total_amount' AS DECIMAL(18,2)) AS split_total_amount, TRY_CAST(data->>'$.split_activity_amount' AS DECIMAL(18,2)) AS split_activity_amount,
           TRY_CAST(data->>'$.split_coupon_amount' AS DECIMAL(18,2)) AS split_coupon_amount, ts AS detail_ts
    FROM ch WHERE database = 'shop' AND tbl = 'order_detail'
), info AS (
    SELECT data->>'$.id' AS oid, data->>'$.user_id' AS user_id, data->>'$.province_id' AS province_id, data->>'$.order_status' AS order_status, data->>'$.operate_time' AS operate_time, type,
           json_transform(old, '"MAP(VARCHAR, VARCHAR)"') AS old
    FROM ch WHERE database = 'shop' AND tbl = 'order_info'
), act AS (
    SELECT data->>'$.order_detail_id' AS did, data->>'$.activity_id' AS activity_id, data->>'$.activity_rule_id' AS activity_rule_id
    FROM ch WHERE database = 'shop' AND tbl = 'order_detail_activity'
), cpn AS (
    SELECT data->>'$.order_detail_id' AS cid, data->>'$.coupon_id' AS coupon_id
    FROM ch WHERE database = 'shop' AND tbl = 'order_detail_coupon'
), wide AS (
    SELECT d.id, d.order_id, i.user_id, i.order_status, d.sku_id, d.sku_name, d.order_price, i.province_id,
           a.activity_id, a.activity_rule_id, c.coupon_id, strftime(try_strptime(d.create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, d.create_time,
           strftime(try_strptime(i.operate_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS operate_date_id, i.operate_time, d.source_id, d.source_type_id,
           b.dic_name AS source_type_name, d.sku_num, d.split_activity_amount, d.split_coupon_amount,
           d.split_total_amount, i.type, i.old, d.detail_ts
    FROM detail d JOIN info i ON d.order_id = i.oid
    JOIN base_dic b ON b.dic_code = d.source_type_id
    LEFT JOIN act a ON a.did = d.id
    LEFT JOIN cpn c ON c.cid = d.id
)
SELECT id, order_id, user_id, sku_id, sku_name, order_price, province_id, activity_id, activity_rule_id, coupon_id,
       source_id, source_type_id, source_type_name, sku_num, split_activity_amount, split_coupon_amount,
       operate_time AS cancel_time, split_total_amount
FROM wide WHERE type = 'update' AND old['order_status'] IS NOT NULL AND order_status = '1003'
