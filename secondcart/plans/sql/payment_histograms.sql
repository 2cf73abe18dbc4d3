-- Fifty equal bins for each payment feature, decided in whole hundredths.
-- uses: numeric_feature_cells
WITH amounts AS (
    SELECT feature, round(x * 100)::BIGINT AS hundredths
    FROM numeric_feature_cells
    WHERE feature IN ('payment_sequential', 'payment_installments', 'payment_value')
        AND x IS NOT NULL
),
bins AS (
    SELECT
        feature,
        if(min(hundredths) = max(hundredths), 50, 0) AS margin,
        min(hundredths) - margin AS low,
        max(hundredths) + margin - low AS width,
        unnest(range(1, 51))::INT AS bin
    FROM amounts
    GROUP BY feature
)
SELECT
    bins.feature,
    bin,
    (low + width * (bin - 1) / 50) / 100 AS lower_edge,
    (low + width * bin / 50) / 100 AS upper_edge,
    count(hundredths) AS row_count
FROM bins
LEFT JOIN amounts
    ON amounts.feature = bins.feature
    AND (hundredths - low) * 50 >= width * (bin - 1)
    AND ((hundredths - low) * 50 < width * bin OR bin = 50)
GROUP BY ALL
