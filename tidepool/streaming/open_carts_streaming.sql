-- open_carts_streaming: DuckDB statement of the same result, over the input tables as views.
WITH once AS (
    SELECT partition, "offset", value FROM (
        SELECT partition, "offset", value, row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS copy
        FROM db_change_records WHERE json_valid(value)) WHERE copy = 1
), ranked AS (
    SELECT value->'$.data' AS cart, value->>'$.type' AS type, TRY_CAST(value->>'$.ts' AS BIGINT) AS ts,
           row_number() OVER (PARTITION BY value->>'$.data.id'
                              ORDER BY TRY_CAST(value->>'$.ts' AS BIGINT) DESC NULLS LAST, partition DESC, "offset" DESC) AS age
    FROM once
    WHERE value->>'$.database' = 'shop' AND value->>'$.table' = 'cart_info' AND value->>'$.data.id' IS NOT NULL
      AND value->>'$.type' IN ('insert', 'update', 'bootstrap-insert', 'delete')
), open AS (
    SELECT cart->>'$.user_id' AS user_id, coalesce(TRY_CAST(cart->>'$.sku_num' AS BIGINT), 0) AS pieces,
           coalesce(TRY_CAST(cart->>'$.cart_price' AS DECIMAL(18, 2)), 0) AS price, ts
    FROM ranked WHERE age = 1 AND type <> 'delete' AND (cart->>'$.is_ordered') IS DISTINCT FROM '1'
)
SELECT user_id, count(*) AS cart_rows, CAST(sum(pieces) AS BIGINT) AS sku_num,
       CAST(sum(CAST(price AS DECIMAL(28, 2)) * CAST(pieces AS DECIMAL(9, 0))) AS DECIMAL(28, 2)) AS amount, max(ts) AS last_ts
FROM open GROUP BY user_id
