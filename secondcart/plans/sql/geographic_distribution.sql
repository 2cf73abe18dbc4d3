-- First orders per customer city and per seller city.
-- uses: feature_table
WITH places (role, state, city, lat, lng, repeat_customer) AS (
    SELECT 'customer', customer_state, customer_city, customer_lat, customer_lng, repeat_customer
    FROM feature_table
    UNION ALL
    SELECT 'seller', seller_state, seller_city, seller_lat, seller_lng, repeat_customer
    FROM feature_table
)
SELECT
    role, state, city,
    count(*) AS first_orders,
    count(*) FILTER (repeat_customer = 1) AS repeat_orders,
    count(*) / (SELECT count(*) FROM feature_table) AS share,
    avg(lat) AS lat,
    avg(lng) AS lng
FROM places
GROUP BY role, state, city
