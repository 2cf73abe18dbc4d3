-- Per order: the first review id, the mean score and the joined messages.
SELECT
    order_id,
    first(review_id ORDER BY line_no) AS review_id,
    avg(review_score) AS review_score,
    string_agg(coalesce(review_comment_message, 'nan'), ' ' ORDER BY line_no)
        AS review_comment_message
FROM order_reviews
GROUP BY order_id
