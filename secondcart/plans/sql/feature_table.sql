-- The labelled features, with equal rows merged under their smallest order id.
-- uses: labelled_features
SELECT min(order_id) AS order_id, * EXCLUDE (order_id)
FROM labelled_features
GROUP BY ALL
