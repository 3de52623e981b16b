-- enrich_order_details: DuckDB statement of the same result, over the input tables as views.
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
),detail AS (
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
), sku AS (
    SELECT pk, max(CASE WHEN col = 'spu_id' THEN value END) AS spu_id, max(CASE WHEN col = 'tm_id' THEN value END) AS tm_id,
           max(CASE WHEN col = 'category3_id' THEN value END) AS category3_id
    FROM last WHERE sink_table = 'dim_sku_info' GROUP BY pk
), prov AS (
    SELECT pk, max(CASE WHEN col = 'name' THEN value END) AS province_name
    FROM last WHERE sink_table = 'dim_base_province' GROUP BY pk
)
SELECT w.id, w.sku_id, w.province_id, s.spu_id, s.tm_id, s.category3_id, p.province_name
FROM wide w LEFT JOIN sku s ON w.sku_id = s.pk LEFT JOIN prov p ON w.province_id = p.pk
WHERE w.type = 'insert'
