-- One row per feature table row and text feature, with 'missing' for null.
-- uses: feature_table, impute_categories
SELECT order_id, feature, category, repeat_customer
FROM (
    UNPIVOT impute_categories
    ON COLUMNS(* EXCLUDE (order_id, imputed_cells)) INTO NAME feature VALUE category
)
JOIN feature_table USING (order_id)
