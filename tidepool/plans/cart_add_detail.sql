-- cart_add_detail: DuckDB statement of the same result, over the input tables as views.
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
), cart AS (
    SELECT data->>'$.id' AS id, data->>'$.user_id' AS user_id, data->>'$.sku_id' AS sku_id, TRY_CAST(data->>'$.cart_price' AS DECIMAL(18,2)) AS cart_price,
           CAST(CASE WHEN type = 'insert' THEN TRY_CAST(data->>'$.sku_num' AS BIGINT)
                     ELSE TRY_CAST(data->>'$.sku_num' AS BIGINT) - TRY_CAST(old->>'$.sku_num' AS BIGINT) END AS INTEGER) AS sku_num,
           data->>'$.sku_name' AS sku_name, data->>'$.is_checked' AS is_checked, data->>'$.create_time' AS create_time, data->>'$.operate_time' AS operate_time, data->>'$.is_ordered' AS is_ordered, data->>'$.order_time' AS order_time,
           data->>'$.source_type' AS source_type_id, b.dic_name AS source_type_name, data->>'$.source_id' AS source_id, ts
    FROM ch JOIN base_dic b ON b.dic_code = data->>'$.source_type'
    WHERE database = 'shop' AND tbl = 'cart_info'
      AND (type = 'insert' OR (type = 'update' AND old->>'$.sku_num' IS NOT NULL
           AND TRY_CAST(data->>'$.sku_num' AS BIGINT) > TRY_CAST(old->>'$.sku_num' AS BIGINT)))
)
SELECT * FROM cart
