-- dated_file_sink: DuckDB statement of the same result, over the input tables as views.
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, line FROM sensor_feed
