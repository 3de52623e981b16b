-- keyed_sensor_records: DuckDB statement of the same result, over the input tables as views.
SELECT seq, CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS key,
       line AS value
FROM sensor_feed
