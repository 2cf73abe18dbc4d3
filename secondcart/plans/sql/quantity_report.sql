-- Share per basket size and label.
-- uses: feature_table
SELECT
    if(item_quantity > 1, '>1.0', item_quantity || '.0') AS quantity_bucket,
    repeat_customer,
    count(*) AS row_count,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY quantity_bucket), 0) / 100
        AS "percent"
FROM feature_table
WHERE item_quantity IS NOT NULL
GROUP BY quantity_bucket, repeat_customer
