-- Review records as typed rows, or with the reason why they are rejected.
-- uses: export_fields
WITH judged AS (
    SELECT
        line_no,
        CASE
            WHEN len(fields) IS DISTINCT FROM 7 THEN 'shape'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'key'
            WHEN NOT regexp_full_match(fields[3], '-?\d{1,9}') THEN 'value'
            WHEN list_count(times[6:7]) < list_count(fields[6:7]) THEN 'value'
        END AS reject_reason,
        if(reject_reason IS NULL, fields, NULL) AS texts,
        if(reject_reason IS NULL, times, NULL) AS moments
    FROM export_fields
    WHERE kind = 'review'
)
SELECT
    line_no,
    texts[1] AS review_id,
    texts[2] AS order_id,
    texts[3]::INT AS review_score,
    texts[4] AS review_comment_title,
    texts[5] AS review_comment_message,
    moments[6] AS review_creation_date,
    moments[7] AS review_answer_timestamp,
    reject_reason
FROM judged
