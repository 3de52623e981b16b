-- user_register_window: DuckDB statement of the same result, over the input tables as views.
WITH once AS (
    SELECT partition, "offset", value FROM (
        SELECT partition, "offset", value,
               row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS rn
        FROM db_change_records WHERE value IS NOT NULL) WHERE rn = 1
), valid AS (
    SELECT partition, "offset", value FROM once WHERE json_valid(value)
), ch AS (
    SELECT partition, "offset", value->>'$.database' AS database, value->>'$.table' AS tbl,
           value->>'$.type' AS type, TRY_CAST(value->>'$.ts' AS BIGINT) AS ts,
           json_extract(value, '$.data') AS data, json_extract(value, '$.old') AS old
    FROM valid
), reg AS (
    SELECT data->>'$.id' AS user_id, strftime(try_strptime(data->>'$.create_time', '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, data->>'$.create_time' AS create_time, ts
    FROM ch WHERE tbl = 'user_info' AND type = 'insert'
), timed AS (SELECT epoch(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS t FROM reg)
SELECT strftime(epoch_ms(CAST((floor(t / 10) * 10) * 1000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(CAST((floor(t / 10) * 10 + 10) * 1000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS edt, count(*) AS register_ct
FROM timed WHERE t IS NOT NULL GROUP BY floor(t / 10)
