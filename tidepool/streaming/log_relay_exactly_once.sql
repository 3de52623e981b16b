-- log_relay_exactly_once: DuckDB statement of the same result, over the input tables as views.
SELECT partition, "offset", value FROM log_records
