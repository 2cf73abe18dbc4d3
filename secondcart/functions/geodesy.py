"""Geodesic distance on the WGS-84 ellipsoid, using the series expansions of Vincenty (1975).

The series give a geodesic's length and longitude span from a great circle on an auxiliary sphere.
Solving for that circle normally requires iterating to convergence. This implementation takes one
Newton step and converts the longitude residual to a distance correction using Clairaut's relation.
The error is below a millimetre at continental scale, and the calculation is a short, fixed chain of
projections that Spark compiles into the surrounding stage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_MEAN_RADIUS_KM = (EQUATORIAL_RADIUS_KM + _POLAR_RADIUS_KM) / 2
_SECOND_ECCENTRICITY_SQUARED = (EQUATORIAL_RADIUS_KM / _POLAR_RADIUS_KM) ** 2 - 1

# Beyond an arc of 3 radians (about 19,100 km) the problem is ill-conditioned. Fall back to a
# spherical approximation, which is accurate to within 0.5% for such near-antipodal points.
_IS_NEAR_ANTIPODAL = "_arc > 3D"

_FLATTENING_SQL = f"{FLATTENING!r}D"

# Each mapping is one projection and may reference columns from earlier ones. On the auxiliary
# sphere, `_turn` is the longitude difference, `_arc` is the great-circle arc and `az` is its azimuth
# at the equator. `_cos_mid` is the cosine of twice the arc from the equator to the midpoint.
_GREAT_CIRCLE = (
    {
        "_sin_arc": "hypot(_cos2 * sin(_turn), _cos1 * _sin2 - _sin1 * _cos2 * cos(_turn))",
        "_cos_arc": "_sin1 * _sin2 + _cos1 * _cos2 * cos(_turn)",
    },
    {
        "_arc": "atan2(_sin_arc, _cos_arc)",
        "_sin_az": "_cos1 * _cos2 * sin(_turn) / (_sin_arc + 1e-300)",
    },
)
_NEWTON_STEP = {
    "_turn": f"""IF({_IS_NEAR_ANTIPODAL}, _gap, _gap + {_FLATTENING_SQL} * _sin_az * _arc / (1D - {_FLATTENING_SQL} * (
        _sin_az * _sin_az
        + (_cos_arc * (1D - _sin_az * _sin_az) - _sin1 * _sin2) * _arc / (_sin_arc + 1e-300))))"""
}
_SERIES = (
    {
        "_cos_az2": "1D - _sin_az * _sin_az",
        "_u2": f"(1D - _sin_az * _sin_az) * {_SECOND_ECCENTRICITY_SQUARED!r}D",
        "_cos_mid": "_cos_arc - 2D * _sin1 * _sin2 / greatest(1D - _sin_az * _sin_az, 1e-15)",
    },
    {
        "_a": "1D + _u2 * (4096D + _u2 * (-768D + _u2 * (320D - 175D * _u2))) * (1D / 16384D)",
        "_b": "_u2 * (256D + _u2 * (-128D + _u2 * (74D - 47D * _u2))) * (1D / 1024D)",
        "_c": f"{_FLATTENING_SQL} / 16D * _cos_az2 * (4D + {_FLATTENING_SQL} * (4D - 3D * _cos_az2))",
        "_wave": "_cos_arc * (2D * _cos_mid * _cos_mid - 1D)",
    },
)
_LENGTH_KM = f"""{_POLAR_RADIUS_KM!r}D * _a * (_arc - _b * _sin_arc * (_cos_mid + 0.25D * _b * (
    _wave - 1D / 6D * _b * _cos_mid
        * (4D * _sin_arc * _sin_arc - 3D) * (4D * _cos_mid * _cos_mid - 3D))))"""
_LONGITUDE_RESIDUAL = f"""_gap - _turn
    + (1D - _c) * {_FLATTENING_SQL} * _sin_az * (_arc + _c * _sin_arc * (_cos_mid + _c * _wave))"""
_DISTANCE_KM = f"""IF({_IS_NEAR_ANTIPODAL}, {_MEAN_RADIUS_KM!r}D * _arc,
    {_LENGTH_KM} + {EQUATORIAL_RADIUS_KM!r}D * _sin_az * ({_LONGITUDE_RESIDUAL}))"""


def with_distance_km(
    df: DataFrame, start: tuple[str, str], end: tuple[str, str], output_column: str
) -> DataFrame:
    """Add the distance in km between two (latitude, longitude) column pairs given in degrees.

    The result is null if a coordinate is null or non-finite, or a latitude is outside [-90, 90].
    """
    lat1, lng1, lat2, lng2 = (f"`{name}`" for name in (*start, *end))
    has_valid_latitudes = f"abs({lat1}) <= 90D AND abs({lat2}) <= 90D"
    delta_lng = f"IF({has_valid_latitudes}, nanvl(radians(({lng2} - {lng1}) % 360D), NULL), NULL)"
    initial_projection = {"_gap": delta_lng, "_turn": delta_lng}
    for i, latitude in enumerate((lat1, lat2), start=1):
        reduced_lat = f"atan((1D - {_FLATTENING_SQL}) * tan(radians({latitude})))"
        initial_projection |= {
            f"_sin{i}": f"sin({reduced_lat})",
            f"_cos{i}": f"cos({reduced_lat})",
        }

    projected_df = df
    for projection in (
        initial_projection,
        *_GREAT_CIRCLE,
        _NEWTON_STEP,
        *_GREAT_CIRCLE,
        *_SERIES,
    ):
        projected_df = projected_df.withColumns(
            {name: F.expr(sql) for name, sql in projection.items()}
        )
    # Use explode to block predicate pushdown. Pushing a filter below these projections would inline
    # each expression at every reference, producing more code than Spark can compile.
    return projected_df.select(
        *df.columns, F.explode(F.array(F.expr(_DISTANCE_KM))).alias(output_column)
    )
