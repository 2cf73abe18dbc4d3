-- Captured second orders and the remaining cohort, for three horizons.
-- uses: customer_history
WITH people AS (
    SELECT *, max(first_purchase) OVER () AS newest, unnest([90, 183, 365]) AS horizon_days
    FROM customer_history
),
judged AS (
    SELECT
        *,
        newest - to_days(horizon_days) AS cutoff,
        first_purchase < cutoff AS mature,
        days_to_second < horizon_days AS captured
    FROM people
)
SELECT
    horizon_days,
    count(days_to_second) AS second_buyers,
    count(*) FILTER (captured) AS captured_buyers,
    captured_buyers / nullif(second_buyers, 0) AS captured_share,
    cutoff,
    count(*) FILTER (mature) AS mature_people,
    count(*) FILTER (mature AND captured) AS repeat_people,
    repeat_people / nullif(mature_people, 0) AS repeat_rate
FROM judged
GROUP BY horizon_days, cutoff
