-- action_detail: DuckDB statement of the same result, over the input tables as views.
WITH rec AS (
    SELECT partition, "offset", value,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS top_type
    FROM log_records
), obj AS (
    SELECT partition, "offset", value,
           json_type(value, '$.common') AS common_type
    FROM rec WHERE top_type = 'OBJECT'
), clean AS (
    SELECT partition, "offset", value,
           value->>'$.common.mid' AS mid,
           TRY_CAST(value->>'$.ts' AS BIGINT) AS ts,
           CAST(floor(TRY_CAST(value->>'$.ts' AS BIGINT) / 86400000) AS BIGINT) AS day,
           value->>'$.common.is_new' AS is_new_raw,
           json_type(value, '$.start') = 'OBJECT' AS has_start,
           coalesce(json_type(value, '$.err') = 'OBJECT', false) AS has_err
    FROM obj WHERE common_type = 'OBJECT'
), first_visit AS (
    SELECT mid, day - CASE WHEN is_new_raw = '1' THEN 0 ELSE 1 END AS first_day FROM (
        SELECT mid, day, is_new_raw,
               row_number() OVER (PARTITION BY mid ORDER BY ts, partition, "offset") AS rn
        FROM clean WHERE ts IS NOT NULL) WHERE rn = 1
), repaired AS (
    SELECT c.*, CASE WHEN c.is_new_raw = '1' AND c.day <> f.first_day THEN '0' ELSE c.is_new_raw END AS is_new
    FROM clean c LEFT JOIN first_visit f ON c.mid IS NOT DISTINCT FROM f.mid
), els AS (
    SELECT partition, "offset", mid, value->>'$.common.uid' AS uid, value->>'$.page.page_id' AS page_id,
           json_extract(value, '$.actions[*]') AS items
    FROM clean WHERE NOT coalesce(has_start, false) AND json_type(value, '$.actions') = 'ARRAY'
), exploded AS (
    SELECT partition, "offset", mid, uid, page_id, unnest(range(len(items))) AS i, items FROM els
)
SELECT partition, "offset", CAST(i AS INTEGER) AS idx, mid, uid, page_id,
       items[i + 1]->>'$.action_id' AS action_id, items[i + 1]->>'$.item' AS item,
       items[i + 1]->>'$.item_type' AS item_type, TRY_CAST(items[i + 1]->>'$.ts' AS BIGINT) AS ts
FROM exploded
