-- Per order: highest counters, the total in exact cents, and the first payment type.
SELECT
    order_id,
    max(payment_sequential) AS payment_sequential,
    max(payment_installments) AS payment_installments,
    coalesce(sum(if(isfinite(payment_value), payment_value, NULL)::VARCHAR::DECIMAL(18, 2)), 0)
        ::DOUBLE AS payment_value,
    any_value(payment_type ORDER BY line_no) AS payment_type
FROM order_payments
GROUP BY order_id
