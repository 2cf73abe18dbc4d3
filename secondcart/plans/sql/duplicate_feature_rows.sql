-- Every member of every set of labelled rows that differ only in their order id.
-- uses: labelled_features
WITH sets AS (
    SELECT list(order_id) AS ids, * EXCLUDE (order_id) FROM labelled_features GROUP BY ALL
)
SELECT
    * EXCLUDE (ids),
    len(ids) AS group_size,
    list_min(ids) AS kept_order_id,
    order_id <> list_min(ids) AS is_surplus
FROM (SELECT unnest(ids) AS order_id, * FROM sets WHERE len(ids) > 1)
