-- comment_detail: DuckDB statement of the same result, over the input tables as views.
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
SELECT data->>'$.id' AS id, data->>'$.user_id' AS user_id, data->>'$.sku_id' AS sku_id, data->>'$.order_id' AS order_id, strftime(try_strptime(data->>'$.create_time', '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, data->>'$.create_time' AS create_time,
       data->>'$.appraise' AS appraise_code, b.dic_name AS appraise_name, ts
FROM ch JOIN base_dic b ON b.dic_code = data->>'$.appraise'
WHERE tbl = 'comment_info' AND type = 'insert'
