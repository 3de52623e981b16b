-- window_count_refires: DuckDB statement of the same result, over the input tables as views.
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
), marks AS (
    SELECT seq, id, ts, floor(ts / 10) * 10 AS s,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS m
    FROM readings
), results AS (
    SELECT id, s, NULL AS refire_seq, count(*) AS n FROM marks WHERE m IS NULL OR m < s + 10 GROUP BY id, s
    UNION ALL SELECT id, s, seq, 1 FROM marks WHERE m >= s + 10 AND m < s + 12
)
SELECT id, to_timestamp(s) AS window_start, row_number() OVER w AS firing, refire_seq, CAST(sum(n) OVER w AS BIGINT) AS cnt
FROM results WINDOW w AS (PARTITION BY id, s ORDER BY refire_seq NULLS FIRST)
