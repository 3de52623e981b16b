-- log_route_records: DuckDB statement of the same result, over the input tables as views.
SELECT partition, "offset", CAST(CASE WHEN contains(value, 'lin') THEN 0 ELSE 1 END AS INTEGER) AS target_partition,
       value || '2' AS new_value
FROM log_records WHERE value IS NOT NULL
