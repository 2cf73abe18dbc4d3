-- Share and payment means per payment type and label.
-- uses: feature_table
SELECT
    payment_type,
    repeat_customer,
    count(*) AS row_count,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY payment_type), 0) / 100
        AS "percent",
    round_even(avg(round(payment_value * 100)), 0) / 100 AS mean_value,
    round_even(avg(payment_installments * 100), 0) / 100 AS mean_installments,
    round_even(avg(payment_sequential * 100), 0) / 100 AS mean_sequential
FROM feature_table
WHERE payment_type IS NOT NULL
GROUP BY payment_type, repeat_customer
