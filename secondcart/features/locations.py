"""Zip prefix centroids and customer-to-seller distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.functions.geodesy import with_distance_km
from secondcart.functions.numbers import finite_or_null
from secondcart.operators.joins import look_up
from secondcart.operators.quantiles import approx_quantile, exact_quantiles

# Exclusive latitude bounds of the marketplace's country.
COUNTRY_LATITUDE_BOUNDS = (-34.0, 6.0)

COORDINATES = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")

_ZIP = "zip_code_prefix"
_MEDIAN_SPECS = {"lat": ("lat", 0.5), "lng": ("lng", 0.5)}


def _select_coordinates(geolocation: DataFrame) -> DataFrame:
    return geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(_ZIP),
        finite_or_null("geolocation_lat").alias("lat"),
        finite_or_null("geolocation_lng").alias("lng"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the point count and exact median coordinates for each zip prefix."""
    point_count = F.count("*").alias("point_count")
    return exact_quantiles(
        _select_coordinates(geolocation), [_ZIP], _MEDIAN_SPECS, also=[point_count]
    )


def compute_bounded_zip_centroids(
    geolocation: DataFrame,
    latitude_bounds: tuple[float, float] = COUNTRY_LATITUDE_BOUNDS,
) -> DataFrame:
    """Like :func:`zip_centroids`, using only points strictly within ``latitude_bounds``.

    ``dropped_count`` counts the excluded points. Prefixes with no in-bounds points are omitted.
    """
    min_lat, max_lat = latitude_bounds
    in_bounds = (F.col("lat") > min_lat) & (F.col("lat") < max_lat)
    points = _select_coordinates(geolocation).withColumns(
        {axis: F.when(in_bounds, F.col(axis)) for axis in _MEDIAN_SPECS}
    )
    counts = [
        F.count("lat").alias("point_count"),
        F.count_if(F.col("lat").isNull()).alias("dropped_count"),
    ]
    return exact_quantiles(points, [_ZIP], _MEDIAN_SPECS, also=counts).filter(
        F.col("point_count") > 0
    )


def compute_approx_zip_centroids(
    geolocation: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Approximate :func:`zip_centroids` in one scan, with medians within ``rank_error``."""
    medians = [
        approx_quantile(axis, 0.5, rank_error).alias(axis) for axis in _MEDIAN_SPECS
    ]
    return (
        _select_coordinates(geolocation)
        .groupBy(_ZIP)
        .agg(F.count("*").alias("point_count"), *medians)
    )


def with_coordinates(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` for ``<role>_zip_code_prefix``; null if unknown."""
    coordinates = centroids.select(_ZIP, "lat", "lng")
    prefixed = coordinates.toDF(*(f"{role}_{column}" for column in coordinates.columns))
    return look_up(df, prefixed, f"{role}_{_ZIP}")


def with_customer_seller_distance(orders: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the customer and seller ``COORDINATES``, and ``customer_seller_dist`` in kilometres."""
    geocoded = with_coordinates(
        with_coordinates(orders, centroids, "customer"), centroids, "seller"
    )
    return with_distance_km(
        geocoded, COORDINATES[:2], COORDINATES[2:], "customer_seller_dist"
    )
