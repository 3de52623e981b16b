-- dirty_logs: DuckDB statement of the same result, over the input tables as views.
WITH rec AS (
    SELECT partition, "offset", value,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS top_type
    FROM log_records
), typed AS (
    SELECT partition, "offset", value,
           CASE WHEN top_type = 'OBJECT' THEN json_type(value, '$.common') END AS common_type
    FROM rec
)
SELECT partition, "offset", value FROM typed WHERE common_type IS NULL OR common_type <> 'OBJECT'
