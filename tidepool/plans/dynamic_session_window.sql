-- dynamic_session_window: DuckDB statement of the same result, over the input tables as views.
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
), spans AS (
  SELECT id, seq, ts, ts + greatest(vc, 1) AS e FROM readings
), flagged AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR ts >= max(e) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 1 ELSE 0 END AS new_session
  FROM spans
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(e)) AS session_end, count(*) AS cnt
FROM numbered GROUP BY id, sid
