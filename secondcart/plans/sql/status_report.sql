-- Share, mean distance and mean review score per order status and label.
-- uses: feature_table
SELECT
    order_status,
    repeat_customer,
    count(*) AS row_count,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY order_status), 0) / 100
        AS "percent",
    round_even(favg(customer_seller_dist * 100), 0) / 100 AS mean_distance,
    round_even(favg(review_score * 100), 0) / 100 AS mean_review_score
FROM feature_table
WHERE order_status IS NOT NULL
GROUP BY order_status, repeat_customer
