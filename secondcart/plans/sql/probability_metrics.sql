-- Average precision and log loss of three scores by rule of thumb.
-- uses: feature_table
WITH scored AS (
    SELECT
        repeat_customer AS label,
        unnest(['review', 'payment', 'constant']) AS model,
        unnest([
            if(review_score IS NULL, 0.05, least(greatest(review_score / 5, 0), 1)),
            coalesce(10 / (10 + abs(payment_value)), 0.05),
            0.05
        ]) AS score
    FROM feature_table
),
ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM scored
)
SELECT
    model,
    count(*) AS row_count,
    count(*) FILTER (label = 1) AS positives,
    avg(precision_here) FILTER (label = 1) AS average_precision,
    avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ranked
GROUP BY model
