-- Days to the second order in 365 equal bins.
-- uses: customer_history
WITH span AS (
    SELECT
        if(min(days_to_second) = max(days_to_second), 0.5, 0) AS margin,
        min(days_to_second) - margin AS low,
        max(days_to_second) + margin - low AS width,
        unnest(range(1, 366))::INT AS bin
    FROM customer_history
    HAVING count(days_to_second) > 0
)
SELECT
    bin,
    (low + width * (bin - 1) / 365)::DOUBLE AS lower_days,
    (low + width * bin / 365)::DOUBLE AS upper_days,
    count(days_to_second) AS people,
    coalesce(sum(order_count), 0)::BIGINT AS order_rows,
    order_rows / sum(order_rows) OVER () AS order_share,
    sum(order_rows) OVER (ORDER BY bin) / sum(order_rows) OVER () AS cumulative_order_share,
    sum(people) OVER (ORDER BY bin) / sum(people) OVER () AS cumulative_people_share
FROM span
LEFT JOIN customer_history
    ON (days_to_second - low) * 365 >= width * (bin - 1)
    AND ((days_to_second - low) * 365 < width * bin OR bin = 365)
GROUP BY bin, low, width
