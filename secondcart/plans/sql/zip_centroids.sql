-- Per zip prefix: the median of each coordinate's finite values.
SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    count(*) AS point_count,
    median(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS lat,
    median(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS lng
FROM geolocation
GROUP BY ALL
