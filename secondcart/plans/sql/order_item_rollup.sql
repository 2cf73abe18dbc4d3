-- Per order: totals, and each representative column's first value among the dearest items.
-- uses: enriched_items
SELECT
    order_id,
    any_value(product_id ORDER BY line_no) FILTER (is_top) AS product_id,
    any_value(seller_id ORDER BY line_no) FILTER (is_top) AS seller_id,
    any_value(product_category_name ORDER BY line_no) FILTER (is_top) AS product_category_name,
    any_value(seller_zip_code_prefix ORDER BY line_no) FILTER (is_top) AS seller_zip_code_prefix,
    any_value(seller_city ORDER BY line_no) FILTER (is_top) AS seller_city,
    any_value(seller_state ORDER BY line_no) FILTER (is_top) AS seller_state,
    max(item_quantity) AS item_quantity,
    max(highest_price) AS highest_price,
    coalesce(sum(price::VARCHAR::DECIMAL(18, 2)), 0)::DOUBLE AS total_price,
    coalesce(sum(freight_value::VARCHAR::DECIMAL(18, 2)), 0)::DOUBLE AS total_freight_value
FROM enriched_items
GROUP BY order_id
