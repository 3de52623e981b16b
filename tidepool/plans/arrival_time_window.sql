-- arrival_time_window: DuckDB statement of the same result, over the input tables as views.
WITH lines AS (
    SELECT seq, stream, line, arrival_ts,
           string_split(regexp_replace(line, ',+$', ''), ',') AS parts
    FROM sensor_feed
), parsed AS (
    SELECT seq, stream, arrival_ts, parts,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS p_ts,
           CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS p_vc
    FROM lines
), all_readings AS (
    SELECT seq, stream, parts[1] AS id, p_ts AS ts, p_vc AS vc, arrival_ts
    FROM parsed
    WHERE len(parts) >= 3 AND p_ts IS NOT NULL AND p_vc IS NOT NULL
), readings AS (
    SELECT * FROM all_readings WHERE stream = 'sensor'
), readings_b AS (
    SELECT * FROM all_readings WHERE stream = 'sensor_b'
)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS cnt
FROM (SELECT id, floor(epoch_us(arrival_ts) / 10000000) * 10 AS s FROM readings) GROUP BY ALL
