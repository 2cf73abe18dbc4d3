-- First orders and repeats per month.
-- uses: feature_table
SELECT
    make_date(year, month, 1) AS month_start,
    count(*) AS first_orders,
    count(*) FILTER (repeat_customer = 1) AS repeat_orders,
    avg(repeat_customer) AS repeat_rate
FROM feature_table
GROUP BY month_start
