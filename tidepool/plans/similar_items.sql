-- similar_items: DuckDB statement of the same result, over the input tables as views.
WITH views AS (
    SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL
), viewers AS (
    SELECT item_id, count(*) AS n FROM views GROUP BY item_id
), common AS (
    SELECT a.item_id, b.item_id AS other, count(*) AS c FROM views a JOIN views b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL
), scored AS (
    SELECT common.item_id, other, c, c / (x.n + y.n - c) AS similarity
    FROM common JOIN viewers x ON common.item_id = x.item_id JOIN viewers y ON other = y.item_id
)
SELECT item_id, CAST(row_number() OVER w AS INT) AS rank, other AS similar_item_id, c AS common_viewers, similarity
FROM scored WINDOW w AS (PARTITION BY item_id ORDER BY similarity DESC, other)
QUALIFY row_number() OVER w <= 10
