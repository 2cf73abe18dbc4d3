-- Order records as typed rows, or with the reason why they are rejected.
-- uses: export_fields
WITH judged AS (
    SELECT
        line_no,
        CASE
            WHEN len(fields) IS DISTINCT FROM 8 THEN 'shape'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'key'
            WHEN list_count(times[4:8]) < list_count(fields[4:8]) THEN 'value'
        END AS reject_reason,
        if(reject_reason IS NULL, fields, NULL) AS texts,
        if(reject_reason IS NULL, times, NULL) AS moments
    FROM export_fields
    WHERE kind = 'order'
)
SELECT
    line_no,
    texts[1] AS order_id,
    texts[2] AS customer_id,
    texts[3] AS order_status,
    moments[4] AS order_purchase_timestamp,
    moments[5] AS order_approved_at,
    moments[6] AS order_delivered_carrier_date,
    moments[7] AS order_delivered_customer_date,
    moments[8] AS order_estimated_delivery_date,
    reject_reason
FROM judged
