-- Calendar fields, and elapsed whole days between purchase, estimate and delivery.
WITH moments AS (
    SELECT
        order_id,
        order_purchase_timestamp AS bought,
        order_estimated_delivery_date AS promised,
        order_delivered_customer_date AS delivered
    FROM shop_orders
)
SELECT
    order_id,
    year(bought)::INT AS year,
    month(bought)::INT AS month,
    day(bought)::INT AS day,
    (isodow(bought) - 1)::INT AS day_of_week,
    (isodow(bought) >= 6)::INT AS is_weekend,
    floor((epoch_us(promised) - epoch_us(bought)) / 864e8)::BIGINT AS purchase_to_est_delivery,
    floor((epoch_us(delivered) - epoch_us(promised)) / 864e8)::BIGINT AS est_delivery_to_actual,
    floor((epoch_us(delivered) - epoch_us(bought)) / 864e8)::BIGINT AS purchase_to_actual
FROM moments
