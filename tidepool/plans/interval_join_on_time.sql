-- interval_join_on_time: DuckDB statement of the same result, over the input tables as views.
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
), sides AS (
    SELECT seq, 'left' AS side, id, ts FROM readings UNION ALL SELECT seq, 'right', id, ts FROM readings_b
), marks AS (
    SELECT *, max(CASE WHEN side = 'left' THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ml,
              max(CASE WHEN side = 'right' THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mr
    FROM sides
), kept AS (
    SELECT * FROM marks WHERE NOT (ml IS NOT NULL AND mr IS NOT NULL AND ts < least(ml, mr))
)
SELECT l.seq AS left_seq, r.seq AS right_seq, l.id, l.ts AS left_ts, r.ts AS right_ts
FROM kept l JOIN kept r ON l.id = r.id AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
WHERE l.side = 'left' AND r.side = 'right'
