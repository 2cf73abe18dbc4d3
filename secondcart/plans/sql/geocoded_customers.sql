-- Customers with the centroid of their zip prefix.
-- uses: zip_centroids
SELECT shop_customers.*, lat AS customer_lat, lng AS customer_lng
FROM shop_customers
LEFT JOIN zip_centroids ON zip_code_prefix = customer_zip_code_prefix
