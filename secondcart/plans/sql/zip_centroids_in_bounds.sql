-- Per zip prefix: the medians of the points inside the country's latitudes.
WITH points AS (
    SELECT *, coalesce(geolocation_lat > -34 AND geolocation_lat < 6, false) AS inside
    FROM geolocation
)
SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    count(*) FILTER (inside) AS point_count,
    count(*) FILTER (NOT inside) AS dropped_count,
    median(geolocation_lat) FILTER (inside) AS lat,
    median(geolocation_lng) FILTER (inside AND isfinite(geolocation_lng)) AS lng
FROM points
GROUP BY ALL
HAVING point_count > 0
