-- For each label, the five categories in which it has the highest share.
-- uses: category_report
SELECT
    repeat_customer,
    (row_number() OVER (
        PARTITION BY repeat_customer ORDER BY "percent" DESC, product_category_name
    ))::INT AS share_rank,
    product_category_name, row_count, "percent", mean_review_score
FROM category_report
QUALIFY share_rank <= 5
