-- Each order's accepted record with the highest line number, or else its stored row.
-- uses: parse_order_csv
WITH states AS (
    SELECT *, NULL::BIGINT AS source_line_no FROM shop_orders
    UNION ALL
    SELECT * EXCLUDE (line_no, reject_reason), line_no FROM parse_order_csv
    WHERE reject_reason IS NULL
)
SELECT
    *,
    CASE
        WHEN source_line_no IS NULL THEN 'kept'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'replaced'
        ELSE 'inserted'
    END AS change
FROM states
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_line_no DESC NULLS LAST) = 1
