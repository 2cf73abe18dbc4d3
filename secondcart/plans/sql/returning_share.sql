-- The percentage of people and of customer-order rows with more than one order.
-- uses: order_count_distribution
WITH units AS (
    SELECT 'customer' AS grain, order_count, people AS n FROM order_count_distribution
    UNION ALL
    SELECT 'order', order_count, fact_rows FROM order_count_distribution
)
SELECT
    grain,
    sum(n)::BIGINT AS total_count,
    sum(if(order_count > 1, n, 0))::BIGINT AS returning_count,
    round_even(10000 * returning_count / total_count, 0) / 100 AS returning_percent
FROM units
GROUP BY grain
