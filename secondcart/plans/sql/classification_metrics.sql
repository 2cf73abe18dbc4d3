-- Confusion counts and metrics of three rules of thumb.
-- uses: feature_table
WITH predictions AS (
    SELECT
        repeat_customer = 1 AS actual,
        unnest(['voucher', 'top_review', 'never']) AS model,
        unnest([payment_type = 'voucher', review_score >= 5, false]) IS TRUE AS predicted
    FROM feature_table
),
metrics AS (
    SELECT
        model,
        count(*) FILTER (predicted AND actual) AS tp,
        count(*) FILTER (predicted AND NOT actual) AS fp,
        count(*) FILTER (NOT predicted AND actual) AS fn,
        count(*) FILTER (NOT predicted AND NOT actual) AS tn,
        (tp + tn) / count(*) AS accuracy,
        tp / greatest(tp + fp, 1) AS "precision",
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        (recall + tn / greatest(tn + fp, 1)) / 2 AS balanced_accuracy
    FROM predictions
    GROUP BY model
)
SELECT *, (row_number() OVER (ORDER BY balanced_accuracy DESC, model))::INT AS model_rank
FROM metrics
