-- hot_items: DuckDB statement of the same result, over the input tables as views.
WITH views AS (
    SELECT item_id, timestamp AS t FROM user_behavior WHERE behavior = 'pv' AND timestamp IS NOT NULL
), win AS (
    SELECT item_id, floor(t / 300) * 300 - k * 300 AS s FROM views, range(12) AS r(k)
), counts AS (
    SELECT s, item_id, count(*) AS view_count FROM win GROUP BY s, item_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY s ORDER BY view_count DESC, item_id ASC) AS rk FROM counts
)
SELECT to_timestamp(s + 3600) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rk <= 3
