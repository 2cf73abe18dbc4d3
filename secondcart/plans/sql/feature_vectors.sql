-- The scaled numeric features with 0 for null, then the encoded text features.
-- uses: robust_scale, ordered_target_encoding
SELECT *
FROM (SELECT order_id, coalesce(COLUMNS(* EXCLUDE (order_id)), 0) FROM robust_scale)
JOIN ordered_target_encoding USING (order_id)
