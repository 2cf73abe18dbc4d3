-- Kilometres from seller to customer on WGS-84, by 20 plain iterations of Vincenty's formula.
-- uses: geocoded_customers, order_item_rollup, zip_centroids
WITH RECURSIVE routes AS (
    SELECT order_id, customer_lat, customer_lng, lat AS seller_lat, lng AS seller_lng
    FROM shop_orders
    JOIN geocoded_customers USING (customer_id)
    LEFT JOIN order_item_rollup USING (order_id)
    LEFT JOIN zip_centroids ON zip_code_prefix = seller_zip_code_prefix
),
iterations AS (
    SELECT
        order_id,
        0 AS step,
        1 / 298.257223563::DOUBLE AS f,
        atan((1 - f) * tan(radians(customer_lat))) AS u1,
        atan((1 - f) * tan(radians(seller_lat))) AS u2,
        radians(seller_lng - customer_lng) AS gap,
        gap AS turn,
        0e0 AS arc,
        0e0 AS cos_az2,
        0e0 AS cos_mid
    FROM routes
    WHERE abs(customer_lat) <= 90 AND abs(seller_lat) <= 90
    UNION ALL
    SELECT
        order_id, step + 1, f, u1, u2, gap,
        gap + (1 - c) * f * sin_az
            * (arc + c * sin(arc) * (cos_mid + c * cos(arc) * (2 * cos_mid ^ 2 - 1))),
        arc, cos_az2, cos_mid
    FROM (
        SELECT
            *,
            atan2(
                sqrt(
                    (cos(u2) * sin(turn)) ^ 2
                    + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2
                ),
                sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)
            ) AS arc,
            if(arc = 0, 0, cos(u1) * cos(u2) * sin(turn) / sin(arc)) AS sin_az,
            1 - sin_az ^ 2 AS cos_az2,
            if(cos_az2 = 0, 0, cos(arc) - 2 * sin(u1) * sin(u2) / cos_az2) AS cos_mid,
            f / 16 * cos_az2 * (4 + f * (4 - 3 * cos_az2)) AS c
        FROM (SELECT * EXCLUDE (arc, cos_az2, cos_mid) FROM iterations WHERE step < 20)
    )
),
lengths AS (
    SELECT
        order_id,
        cos_az2 * (1 / (1 - f) ^ 2 - 1) AS q,
        1 + q / 16384 * (4096 + q * (-768 + q * (320 - 175 * q))) AS a,
        q / 1024 * (256 + q * (-128 + q * (74 - 47 * q))) AS b,
        6378.137 * (1 - f) * a * (arc - b * sin(arc) * (cos_mid + b / 4 * (
            cos(arc) * (2 * cos_mid ^ 2 - 1)
            - b / 6 * cos_mid * (4 * sin(arc) ^ 2 - 3) * (4 * cos_mid ^ 2 - 3)
        ))) AS customer_seller_dist
    FROM iterations
    WHERE step = 20
)
SELECT routes.*, customer_seller_dist
FROM routes
LEFT JOIN lengths USING (order_id)
