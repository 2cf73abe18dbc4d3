"""Tests for geodesic distances, date arithmetic, exact monetary math and seeded random draws."""

import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from secondcart.functions import dates, numbers
from secondcart.functions.draws import uniform_draw
from secondcart.functions.geodesy import (
    EQUATORIAL_RADIUS_KM,
    FLATTENING,
    with_distance_km,
)
from tests.support import to_pandas, collect_sorted_rows, create_df


def compute_distances(spark, routes):
    points_df = create_df(spark, routes, "a double, b double, c double, d double")
    return [
        row.km
        for row in with_distance_km(points_df, ("a", "b"), ("c", "d"), "km").collect()
    ]


def integrate_geodesics(latitudes, azimuths, lengths, num_steps=4000):
    """Compute the endpoints of geodesics starting at longitude 0 using RK4 integration."""
    eccentricity_sq = FLATTENING * (2 - FLATTENING)

    def derivative(state):
        lat, _, azimuth = state
        prime_vertical_radius = EQUATORIAL_RADIUS_KM / np.sqrt(
            1 - eccentricity_sq * np.sin(lat) ** 2
        )
        meridional_radius = (
            prime_vertical_radius**3 * (1 - eccentricity_sq) / EQUATORIAL_RADIUS_KM**2
        )
        lng_rate = np.sin(azimuth) / (prime_vertical_radius * np.cos(lat))
        return np.array(
            [np.cos(azimuth) / meridional_radius, lng_rate, lng_rate * np.sin(lat)]
        )

    state, step = (
        np.radians([latitudes, np.zeros_like(latitudes), azimuths]),
        lengths / num_steps,
    )
    for _ in range(num_steps):
        k1 = derivative(state)
        k2 = derivative(state + step * k1 / 2)
        k3 = derivative(state + step * k2 / 2)
        state = (
            state + step * (k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)) / 6
        )
    return np.degrees(state[:2])


def test_distance_matches_known_values(spark):
    routes = [(0, 0, 1, 0), (0, 0, 0, 1), (0, 179.5, 0, -179.5), (0, 0, 90, 0)]
    expected = [110.574389, 111.319491, 111.319491, 10001.965729]
    assert compute_distances(spark, routes) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("shortest", "longest", "error"), [(1, 8000, 1e-6), (8000, 19000, 1e-4)]
)
def test_distance_matches_integrated_geodesics(spark, shortest, longest, error):
    rng = np.random.default_rng(0)
    start_lats = rng.uniform(-60, 60, 300)
    azimuths = rng.uniform(15, 165, 300)
    lengths = np.linspace(shortest, longest, 300)
    routes = zip(
        start_lats, np.zeros(300), *integrate_geodesics(start_lats, azimuths, lengths)
    )
    assert compute_distances(spark, routes) == pytest.approx(lengths, abs=error)


def test_antipodal_distance_is_within_tolerance(spark):
    routes = [(0, 0, 0, 180), (10, 20, -10, -160), (90, 0, -90, 0), (0, 0, 0.3, 179.7)]
    assert compute_distances(spark, routes) == pytest.approx([20003.93] * 4, rel=0.005)


def test_distance_is_zero_for_identical_points_and_null_for_invalid_points(spark):
    identical = [(-23.55, -46.63, -23.55, -46.63), (0, 0, 0, 0), (5, 180, 5, -180)]
    invalid = [(None, 0, 0, 0), (0, 0, 0, None), (91, 0, 0, 0), (0, math.inf, 0, 0)]
    assert (
        compute_distances(spark, [*identical, *invalid, (math.nan, 0, 0, 0)])
        == [0.0] * 3 + [None] * 5
    )


def test_elapsed_days_are_floored_and_ignore_daylight_saving(spark):
    expected_days = {
        ("2021-01-02 00:00", "2021-01-01 23:00"): -1,
        ("2021-01-02 00:00", "2021-01-01 23:59:59.999999"): -1,
        ("2021-01-02 00:00", "2021-01-01 00:00"): -1,
        ("2021-01-01 23:00", "2021-01-02 01:00"): 0,
        # In the session time zone, DST skips from 02:00 to 03:00 on 14 March.
        ("2021-03-13 12:00", "2021-03-14 12:00"): 1,
        ("2021-03-14 02:30", "2021-03-15 02:30"): 1,
    }
    rows = [tuple(map(datetime.fromisoformat, interval)) for interval in expected_days]
    df = create_df(
        spark, [*rows, (rows[0][0], None)], "a timestamp_ntz, b timestamp_ntz"
    )
    days = df.select(dates.floor_days("a", "b")).collect()
    assert [row[0] for row in days] == [*expected_days.values(), None]


def test_date_parts_index_weekdays_from_monday(spark):
    timestamps = [(datetime(2023, 1, day, 23, 30),) for day in (2, 6, 7, 31)]
    df = create_df(spark, timestamps, "at timestamp_ntz")
    assert collect_sorted_rows(
        df.select(
            *dates.extract_date_parts("at").values(), dates.truncate_to_month("at")
        )
    ) == [
        (2023, 1, day, weekday, is_weekend, date(2023, 1, 1))
        for day, weekday, is_weekend in [(2, 0, 0), (6, 4, 0), (7, 5, 1), (31, 1, 0)]
    ]


def test_money_is_summed_in_exact_cents(spark):
    amounts = [
        (1, 0.1),
        (1, 0.2),
        (2, 1.005),
        (2, -0.125),
        (2, math.inf),
        (3, math.nan),
        (3, None),
    ]
    totals_df = (
        create_df(spark, amounts, "k int, x double")
        .groupBy("k")
        .agg(numbers.sum_money("x"))
    )
    assert collect_sorted_rows(totals_df) == [(1, 0.3), (2, 0.88), (3, 0.0)]


def test_ratios_round_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-210, 210)
        for denominator in (3, 8, 200, 400)
    ]
    df = create_df(spark, [*pairs, (1, 0)], "top long, bottom long")
    ratios = df.select(numbers.rounded_ratio(F.col("top"), F.col("bottom"))).collect()
    expected = [float(round(Fraction(*pair), 2)) for pair in pairs]
    assert [row[0] for row in ratios] == [*expected, None]


def test_monetary_mean_is_exact_before_rounding(spark):
    df = create_df(
        spark,
        [(1, 1.01), (1, 1.02), (2, 1.02), (2, 1.03), (3, None)],
        "k int, x double",
    )
    means_df = df.groupBy("k").agg(numbers.rounded_mean("x"))
    assert collect_sorted_rows(means_df) == [(1, 1.02), (2, 1.02), (3, None)]


def test_draws_are_uniform_and_independent(spark):
    columns = [
        uniform_draw(0, "a", "id"),
        uniform_draw(0, "b", "id"),
        uniform_draw(1, "a", "id"),
    ]
    draws = to_pandas(spark.range(20_000).select(*columns)).to_numpy()
    assert 0 <= draws.min() and draws.max() < 1
    assert np.abs(np.sort(draws, axis=0).T - np.linspace(0, 1, len(draws))).max() < 0.02
    assert np.abs(np.corrcoef(draws.T) - np.eye(3)).max() < 0.03
