-- The five nearest rows of each rare-label row, by comparing it with every other row.
-- uses: feature_vectors
WITH vectors AS (
    SELECT order_id, repeat_customer, [*COLUMNS(* EXCLUDE (order_id, repeat_customer))] AS vector
    FROM feature_vectors
),
compared AS (
    SELECT
        a.order_id,
        unnest(if(a.repeat_customer = b.repeat_customer, ['all', 'minority'], ['all'])) AS scope,
        b.order_id AS neighbour_order_id,
        b.repeat_customer AS neighbour_label,
        list_distance(a.vector, b.vector) AS distance
    FROM vectors a
    JOIN vectors b ON a.order_id <> b.order_id
    WHERE a.repeat_customer = (SELECT (avg(repeat_customer) <= 0.5)::INT FROM vectors)
)
SELECT
    order_id,
    scope,
    (row_number() OVER (PARTITION BY order_id, scope ORDER BY distance, neighbour_order_id))::INT
        AS neighbour_rank,
    neighbour_order_id, neighbour_label, distance
FROM compared
QUALIFY neighbour_rank <= 5
