-- sensor_alarm_streaming: DuckDB statement of the same result, over the input tables as views.
WITH parsed AS (
    SELECT seq, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM sensor_feed WHERE stream = 'sensor'
), readings AS (
    SELECT seq, parts[1] AS id, CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS vc
    FROM parsed WHERE len(parts) >= 3
), timed AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS mark,
           CAST(floor(ts / 10.0) * 10 AS BIGINT) + 10 AS window_end
    FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL AND ts BETWEEN -9000000000000 AND 9000000000000
), changes AS (
    SELECT seq, TRY_CAST(line AS INTEGER) AS threshold FROM sensor_feed
    WHERE stream = 'threshold' AND regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
), alarms AS (
    SELECT t.* FROM timed t ASOF LEFT JOIN changes c ON t.seq >= c.seq
    WHERE (mark IS NULL OR mark < window_end + 2) AND vc > coalesce(c.threshold, 0)
), flagged AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) < 5 THEN 0 ELSE 1 END AS opens FROM alarms
), spells AS (
    SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS spell FROM flagged
)
SELECT id, to_timestamp(min(ts)) AS alarm_start, to_timestamp(max(ts) + 5) AS alarm_end, count(*) AS alarm_count,
       max(vc) AS max_vc, min(seq) AS first_seq
FROM spells GROUP BY id, spell
