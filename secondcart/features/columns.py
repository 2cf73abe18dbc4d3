"""Feature table column names."""

ORDER_ID = "order_id"
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
CATEGORY = "product_category_name"
LABEL = "repeat_customer"

# The 27 features, in feature table column order.
FEATURES = (
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "customer_seller_dist",
    "review_score",
    "purchase_to_est_delivery",
    "est_delivery_to_actual",
    "purchase_to_actual",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "payment_type",
    "total_price",
    "total_freight_value",
    "product_category_name",
    "item_quantity",
    "year",
    "month",
    "day",
    "day_of_week",
    "is_weekend",
    "order_status",
)

TEXT_FEATURES = (
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    "payment_type",
    "product_category_name",
    "order_status",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

# The order of the features in a model's input vector.
VECTOR_FEATURES = NUMERIC_FEATURES + TEXT_FEATURES
