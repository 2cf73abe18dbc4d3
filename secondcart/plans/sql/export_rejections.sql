-- Records and rejections per export and day.
-- uses: parse_order_csv, parse_review_csv
WITH records AS (
    SELECT 'order_csv' AS "export", export_date, reject_reason
    FROM order_csv JOIN parse_order_csv USING (line_no)
    UNION ALL
    SELECT 'review_csv', export_date, reject_reason
    FROM review_csv JOIN parse_review_csv USING (line_no)
)
SELECT
    "export",
    export_date,
    count(*) AS records,
    count(*) FILTER (reject_reason = 'shape') AS shape_rejects,
    count(*) FILTER (reject_reason = 'key') AS key_rejects,
    count(*) FILTER (reject_reason = 'value') AS value_rejects,
    count(reject_reason) / count(*) AS rejected_share
FROM records
GROUP BY "export", export_date
