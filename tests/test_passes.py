"""Tests for passes over ground sites, using synthetic tracks."""

import math
import random

import pytest

from skyledger.analyses.passes import station_passes
from skyledger.session import create_small_df
from tests.comparing import to_tuples

KM_PER_DEGREE = 6371 * math.pi / 180


def run_station_passes(spark, readings, sites, **options):
    return station_passes(
        create_small_df(
            spark, readings, "timestamp_unix long, latitude double, longitude double"
        ),
        create_small_df(spark, sites, "site_latitude double, site_longitude double"),
        **options,
    )


def distance_km(start, end):
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    cosine_term = math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6371 * math.acos(
        max(-1, min(1, math.sin(lat1) * math.sin(lat2) + cosine_term))
    )


def test_pass_spans_midnight_and_antimeridian_and_ends_after_long_gap(spark):
    readings = [
        (86000, 0, 170),
        (86300, 0, 179),
        (86350, 0, 0),
        (86900, 0, 179),
        (87000, 0, -181),
        (87501, 0, -178),
        (300000, 13, 180),
        (300060, 14, 180),
    ]
    passes_df = run_station_passes(
        spark, readings, [(0, -180), (0, -180), (None, 0), (91, 0)]
    )
    assert sorted(to_tuples(passes_df)) == [
        (0, -180, 86000, 86900, 900, 3, pytest.approx(KM_PER_DEGREE), 86300, None),
        (0, -180, 87501, 87501, 0, 1, pytest.approx(2 * KM_PER_DEGREE), 87501, 601),
        (
            0,
            -180,
            300000,
            300000,
            0,
            1,
            pytest.approx(13 * KM_PER_DEGREE),
            300000,
            212499,
        ),
    ]


@pytest.mark.parametrize("range_km", [300, 4000, 25000])
def test_station_passes_match_brute_force(unbroadcast, range_km):
    uniform = random.Random(range_km).uniform
    points = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(340)]
    sites = [(90, 0), (-90, 17), (0, 180), *points[300:]]
    readings = [(1000 * index, *point) for index, point in enumerate(points[:300])]
    expected = [
        (*site, timestamp)
        for site in sites
        for timestamp, *point in readings
        if distance_km(site, point) <= range_km
    ]
    actual = to_tuples(
        run_station_passes(unbroadcast, readings, sites, range_km=range_km)
    )
    assert sorted(row[:3] for row in actual) == sorted(expected) != []
