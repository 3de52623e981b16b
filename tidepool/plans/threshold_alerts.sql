-- threshold_alerts: DuckDB statement of the same result, over the input tables as views.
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
), th AS (
  SELECT seq, TRY_CAST(line AS INTEGER) AS threshold FROM sensor_feed
  WHERE stream = 'threshold' AND regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
), both_ AS (
  SELECT seq, id, vc, NULL::INTEGER AS threshold, true AS is_reading FROM readings
  UNION ALL SELECT seq, NULL, NULL, threshold, false FROM th
), carried AS (
  SELECT *, last_value(threshold IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t
  FROM both_
)
SELECT seq, id, vc, CAST(coalesce(t, 0) AS INTEGER) AS threshold FROM carried
WHERE is_reading AND vc > coalesce(t, 0)
