-- Rows per value of the label and three features.
-- uses: feature_table
WITH cells AS (
    UNPIVOT (
        SELECT COLUMNS(['repeat_customer', 'payment_type', 'order_status', 'day_of_week'])::VARCHAR
        FROM feature_table
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT
    column_name,
    value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS value_rank
FROM cells
GROUP BY column_name, value
