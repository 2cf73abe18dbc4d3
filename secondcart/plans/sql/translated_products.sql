-- Products with their category in English; the last translation of a name applies.
WITH latest AS (
    SELECT * FROM category_translation
    QUALIFY line_no = max(line_no) OVER (PARTITION BY product_category_name)
)
SELECT
    p.product_id,
    p.product_category_name AS original_name,
    if(t.line_no IS NULL, p.product_category_name, t.product_category_name_english)
        AS product_category_name,
    t.line_no IS NOT NULL AS translated
FROM products p
LEFT JOIN latest t ON t.product_category_name = p.product_category_name
