-- log_topic_replay: DuckDB statement of the same result, over the input tables as views.
SELECT partition, "offset", timestamp, value FROM log_records WHERE partition % 3 = 0 AND "offset" >= 100
