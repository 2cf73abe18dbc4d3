-- Mean delivery times and distance per label.
-- uses: feature_table
SELECT
    repeat_customer,
    count(*) AS row_count,
    avg(purchase_to_est_delivery) AS mean_purchase_to_est_delivery,
    avg(est_delivery_to_actual) AS mean_est_delivery_to_actual,
    avg(purchase_to_actual) AS mean_purchase_to_actual,
    avg(customer_seller_dist) AS mean_customer_seller_dist
FROM feature_table
GROUP BY repeat_customer
