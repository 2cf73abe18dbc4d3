-- Pearson correlation of each pair of numeric columns over the rows that have both.
-- uses: feature_table, numeric_feature_cells
WITH cells AS (
    SELECT order_id, feature, x FROM numeric_feature_cells
    UNION ALL
    SELECT order_id, 'repeat_customer', repeat_customer FROM feature_table
)
SELECT
    a.feature AS column_a,
    b.feature AS column_b,
    count(a.x + b.x) AS pair_count,
    if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation,
    CASE
        WHEN round(abs(correlation), 12) > 0.75 THEN 'S'
        WHEN round(abs(correlation), 12) > 0.5 THEN 'M'
        WHEN round(abs(correlation), 12) > 0.25 THEN 'W'
        ELSE ''
    END AS strength
FROM cells a
JOIN cells b USING (order_id)
GROUP BY a.feature, b.feature
