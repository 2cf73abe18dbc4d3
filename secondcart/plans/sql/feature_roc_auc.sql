-- Each numeric feature's area under the ROC curve, from the positives' mean ranks.
-- uses: numeric_feature_cells
WITH ranked AS (
    SELECT
        feature,
        repeat_customer,
        if(feature = 'customer_seller_dist', round(x, 3), x) AS score,
        rank() OVER (PARTITION BY feature ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mean_rank
    FROM numeric_feature_cells
)
SELECT
    feature,
    count(score) FILTER (repeat_customer = 1) AS positives,
    count(score) FILTER (repeat_customer = 0) AS negatives,
    (
        sum(mean_rank) FILTER (repeat_customer = 1 AND score IS NOT NULL)
        - positives * (positives + 1) / 2
    ) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY feature
