-- bounce_detail: DuckDB statement of the same result, over the input tables as views.
WITH dummy AS (SELECT 1), once AS (
    SELECT partition, "offset", value FROM (
        SELECT partition, "offset", value,
               row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS rn
        FROM log_records WHERE value IS NOT NULL) WHERE rn = 1
), o_rec AS (
    SELECT partition, "offset", value,
           CASE WHEN json_valid(value) THEN json_type(value) END AS top_type
    FROM once
), o_obj AS (
    SELECT partition, "offset", value, json_type(value, '$.common') AS common_type FROM o_rec WHERE top_type = 'OBJECT'
), o_clean AS (
    SELECT partition, "offset", value,
           value->>'$.common.mid' AS mid,
           TRY_CAST(value->>'$.ts' AS BIGINT) AS ts,
           CAST(floor(TRY_CAST(value->>'$.ts' AS BIGINT) / 86400000) AS BIGINT) AS day,
           value->>'$.common.is_new' AS is_new_raw,
           json_type(value, '$.start') = 'OBJECT' AS has_start
    FROM o_obj WHERE common_type = 'OBJECT'
), o_first AS (
    SELECT mid, day - CASE WHEN is_new_raw = '1' THEN 0 ELSE 1 END AS first_day FROM (
        SELECT mid, day, is_new_raw, row_number() OVER (PARTITION BY mid ORDER BY ts, partition, "offset") AS rn
        FROM o_clean WHERE ts IS NOT NULL) WHERE rn = 1
), pages AS (
    SELECT c.partition, c."offset", c.mid, c.ts, c.day,
           CASE WHEN c.is_new_raw = '1' AND c.day <> f.first_day THEN '0' ELSE c.is_new_raw END AS is_new,
           c.value->>'$.common.uid' AS uid, c.value->>'$.common.ch' AS ch,
           c.value->>'$.common.ar' AS ar, c.value->>'$.common.vc' AS vc,
           c.value->>'$.page.page_id' AS page_id, c.value->>'$.page.last_page_id' AS last_page_id,
           c.value->>'$.page.item' AS item, c.value->>'$.page.item_type' AS item_type,
           TRY_CAST(c.value->>'$.page.during_time' AS BIGINT) AS during_time,
           (c.value->>'$.page.last_page_id') IS NULL AS is_entry
    FROM o_clean c LEFT JOIN o_first f ON c.mid IS NOT DISTINCT FROM f.mid
    WHERE NOT coalesce(c.has_start, false)
), uv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, partition, "offset") AS rn
        FROM pages WHERE is_entry AND mid IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
), nexts AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(is_entry) OVER w AS next_is_entry
    FROM pages WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY mid ORDER BY ts, partition, "offset")
), uj AS (
    SELECT * FROM nexts
    WHERE is_entry AND (next_ts IS NULL OR next_ts - ts >= 10000 OR next_is_entry)
)
SELECT partition, "offset", mid, ts, page_id, ch, ar, vc, is_new FROM uj
