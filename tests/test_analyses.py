"""Tests for the analyses, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from skyledger.analyses import encounters, records, standard, track
from skyledger.datasets import APPROACHES, POSITIONS
from tests.comparing import to_tuples
from tests.rows import JUNE_FIRST_UNIX, create_df

JUNE = date(2026, 6, 1)


def create_approaches_df(spark, *rows):
    defaults = {"reference_date": JUNE, "is_hazardous": 1}
    rows_with_ids = [
        {"object_id": f"{n:02}", **defaults, **row} for n, row in enumerate(rows)
    ]
    return create_df(spark, rows_with_ids, APPROACHES.stored_schema)


def create_positions_df(spark, *readings):
    """Create a positions DataFrame from ``(seconds since 1 June, latitude, longitude)`` tuples."""
    rows = [
        {
            "timestamp_unix": JUNE_FIRST_UNIX + offset_s,
            "latitude": Decimal(lat),
            "longitude": Decimal(lon),
        }
        for offset_s, lat, lon in readings
    ]
    return create_df(spark, rows, POSITIONS.stored_schema)


def test_closest_approaches_breaks_ties_by_lowest_key(spark):
    tied_df = create_approaches_df(spark, *[{"distance_km": Decimal("10.5")}] * 11)
    result_df = standard.closest_approaches(tied_df).select("object_id", "distance_km")
    assert to_tuples(result_df) == [(f"{n:02}", 11) for n in range(10)]


def test_hazard_ranking_uses_unrounded_velocity(spark):
    approaches_df = create_approaches_df(
        spark, *({"velocity_kms": Decimal(v)} for v in ("20.5001", "20.5004")), {}
    )
    result_df = standard.hazard_ranking(approaches_df).select(
        "object_id", "velocity_kms", "velocity_rank"
    )
    assert to_tuples(result_df) == [("02", None, 1), ("01", 20.5, 2), ("00", 20.5, 3)]


def test_closest_since_handles_long_run_of_increasing_distances(spark):
    increasing_rows = [
        {
            "reference_date": JUNE + timedelta(n),
            "distance_km": Decimal(n),
            "is_hazardous": 0,
        }
        for n in range(1, 257)
    ]
    last_day = JUNE + timedelta(300)
    probe_rows = [
        {"reference_date": last_day, "distance_km": Decimal(n)} for n in range(258)
    ]
    result_df = records.closest_since(
        create_approaches_df(spark, *increasing_rows, *probe_rows)
    )
    expected = {0: None, **{n: 300 - n for n in range(1, 257)}, 257: 44}
    assert dict(to_tuples(result_df.select("distance_km", "days_since"))) == expected


def test_one_hour_neighbour_window_is_inclusive_and_spans_midnight(spark):
    timestamps = (
        "2026-May-31 23:30",
        "2026-Jun-01 00:30",
        "2026-Jun-01 00:31",
        "2026-06-01",
    )
    approaches_df = create_approaches_df(
        spark, *({"approach_time": ts} for ts in timestamps)
    )
    result_df = encounters.concurrent_approaches(approaches_df).select(
        "object_id", "neighbours"
    )
    assert dict(to_tuples(result_df)) == {"00": 1, "01": 2, "02": 1}


def test_as_of_join_matches_same_second_and_months_old_positions(spark):
    approaches_df = create_approaches_df(
        spark, *({"reference_date": JUNE + timedelta(n)} for n in (-1, 0, 100))
    )
    result_df = encounters.station_at_approach(
        approaches_df, create_positions_df(spark, (0, 1, 2), (1, 3, 4))
    )
    assert sorted(to_tuples(result_df.select("object_id", "latitude", "age_s"))) == [
        ("00", None, None),
        ("01", 1, 0),
        ("02", 3, 100 * 86400 - 1),
    ]


def test_resampling_interpolates_shortest_arc_and_skips_outages(spark):
    positions_df = create_positions_df(
        spark, (-90, 0, 177), (90, 6, -177), (720, 0, 0), (840, 0, 180)
    )
    actual = [
        (row[0] - JUNE_FIRST_UNIX, *row[1:])
        for row in to_tuples(track.track_by_minute(positions_df))
    ]
    assert sorted(actual) == [
        (-60, 1, 178, True),
        (0, 3, -180, True),
        (60, 5, -178, True),
        (720, 0, 0, False),
        (780, 0, -90, True),
        (840, 0, -180, False),
    ]


def test_step_across_midnight_and_antimeridian_is_assigned_to_later_day(spark):
    positions_df = create_positions_df(
        spark, (-300, 0, "179.5"), (0, 91, 0), (300, 0, "-179.5"), (901, 0, 0)
    )
    (row,) = track.daily_ground_track(positions_df).collect()
    assert (row.track_date, row.steps, row.tracked_s) == (JUNE, 1, 600)
    assert row.distance_km == pytest.approx(111.195, abs=0.001)
