"""Tests that compare query results on small synthetic edge cases with hand-computed values."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from skyledger.plans import approaches, quality, track
from tests.awkward import to_utc_datetime, write_snapshot
from tests.comparing import to_tuples
from tests.rows import JUNE_FIRST_UNIX, entry, position

SECONDS_PER_DAY = 86400
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on a snapshot of only the given tables, rounding doubles to six places."""

    def round_floats(row):
        return tuple(
            round(value, 6) if isinstance(value, float) else value for value in row
        )

    def run_query(query, **tables):
        write_snapshot(tmp_path, tables)
        return Counter(map(round_floats, to_tuples(query(spark, str(tmp_path)))))

    return run_query


def rows(*expected):
    return Counter(expected)


def june_date(day):
    return date(2026, 6, day)


def add_file_names(*documents):
    return [
        {"file_name": f"f{n}", **document} for n, document in enumerate(documents, 1)
    ]


def feed(**ids_by_day):
    """Build a feed with one object per character, e.g. ``d1="ab"`` lists a and b on 1 June."""
    entries_by_date = {
        f"2026-06-0{day[1]}": list(map(entry, ids)) for day, ids in ids_by_day.items()
    }
    return {"near_earth_objects": entries_by_date}


def make_reading(second, latitude=0, longitude=0, **overrides):
    defaults = {
        "timestamp_utc": to_utc_datetime(second),
        "hour_utc": second // 3600 % 24,
        "quadrant": "NE",
    }
    coordinates = {
        "latitude": Decimal(str(latitude)),
        "longitude": Decimal(str(longitude)),
    }
    return {"timestamp_unix": second, **coordinates, **defaults, **overrides}


def make_approach(object_id, day, **overrides):
    measures = {
        name: Decimal(value) for name, value in overrides.items() if "_km" in name
    }
    return {
        "object_id": object_id,
        "reference_date": june_date(day),
        **overrides,
        **measures,
    }


def make_forecast(batch_id, line_no, distance_km, **overrides):
    defaults = {"object_id": "a", "reference_date": june_date(9), "velocity_kms": 1.0}
    return {
        "batch_id": batch_id,
        "line_no": line_no,
        "distance_km": distance_km,
        **defaults,
        **overrides,
    }


def test_approach_is_withdrawn_only_by_later_feeds_with_entries_for_same_date(run):
    feeds = add_file_names(
        feed(d1="abbc", d2="a"),
        feed(d1="ab", d2=""),
        feed(d1="ac"),
        feed(d1="ac", d3="z"),
    )
    assert run(quality.withdrawn_approaches, approach_feeds=feeds) == rows(
        ("b", june_date(1), 2, "f1", "f2", 2)
    )


def test_stored_approach_checks_flag_values_just_outside_valid_range(run):
    valid_fields = {"approach_time": "2026-Jun-01 23:59", "is_hazardous": 0}
    cases = {
        "late but sound": {
            "ingestion_ts": "2026-06-01T23:59:59.9",
            "distance_km": "0.001",
        },
        "date only": {"approach_time": "2026-06-01", "ingestion_ts": "unknown"},
        "a": {"approach_time": "2026-Jun-01 24:00"},
        "b": {"approach_time": "2026-Jun-02 00:00", "is_hazardous": None},
        "c": {"diameter_km": 0, "is_hazardous": 2},
        "d": {"ingestion_ts": "2026-06-02T00:00:00"},
    }
    stored = [
        make_approach(name, 1, **valid_fields | overrides)
        for name, overrides in cases.items()
    ]
    assert run(quality.stored_approach_checks, stored_approaches=stored) == rows(
        ("a", june_date(1), "time_unreadable"),
        ("b", june_date(1), "time_on_other_day"),
        ("b", june_date(1), "flag_unknown"),
        ("c", june_date(1), "measure_not_positive"),
        ("c", june_date(1), "flag_unknown"),
        ("d", june_date(1), "ingested_afterwards"),
    )


def test_fetch_reliability_groups_by_run_date_and_uses_first_success(run):
    attempts = [
        (0, 1, 399, "{}"),
        (0, 1, 500, "{}"),
        (3600, 1, None, None),
        (3600, 2, 200, "{}"),
        (SECONDS_PER_DAY - 1, 1, 400, "{}"),
        (SECONDS_PER_DAY - 1, 2, 200, "[]"),
        (SECONDS_PER_DAY, 1, 200, "{} {}"),
    ]
    responses = [
        {"feed": "position", "run_at": to_utc_datetime(JUNE_FIRST_UNIX + second)}
        | {"response_id": n, "attempt": attempt, "http_status": status, "body": body}
        for n, (second, attempt, status, body) in enumerate(attempts)
    ]
    assert run(quality.fetch_reliability, api_responses=responses) == rows(
        ("position", june_date(1), 3, 6, 1, 1, 1, 1),
        ("position", june_date(2), 1, 1, 0, 0, 0, 1),
    )


def test_feed_count_check_counts_all_elements_under_all_keys(run):
    entries_by_date = {"2026-06-01": [None, entry("a")], "2026-06-02": []}
    entries_by_date |= {"2026-02-30": [entry("a")], "x": None}
    feeds = [
        {"element_count": n, "near_earth_objects": entries_by_date}
        for n in ("003", "4", "2", " 3")
    ]
    feeds = add_file_names(*feeds, {"element_count": "0"})
    assert run(quality.feed_count_check, approach_feeds=feeds) == rows(
        ("f1", 3, 3, 4, 2, 2, "ok"),
        ("f2", 4, 3, 4, 2, 2, "short"),
        ("f3", 2, 3, 4, 2, 2, "over"),
        ("f4", None, 3, 4, 2, 2, "undeclared"),
        ("f5", 0, 0, 0, 0, 0, "ok"),
    )


def test_raw_field_profile_distinguishes_missing_from_unparseable(run):
    documents = add_file_names(
        position("2E3", " .5 ", ""), position("NaN", "-1", "3.5d"), {"timestamp": "0"}
    )
    entries = [
        None,
        entry("a", ("7", "x"), ("1", "1"), magnitude="12,75", diameter=("0", None)),
    ]
    feeds = add_file_names({"near_earth_objects": {"any": entries}})
    assert run(
        quality.raw_field_profile, position_docs=documents, approach_feeds=feeds
    ) == rows(
        ("positions", "timestamp", 3, 0, 1, 2, 0, 2000),
        ("positions", "latitude", 3, 1, 0, 2, -1, 0.5),
        ("positions", "longitude", 3, 1, 2, 0, None, None),
        ("approaches", "magnitude", 2, 1, 1, 0, None, None),
        ("approaches", "diameter_min", 2, 1, 0, 1, 0, 0),
        ("approaches", "diameter_max", 2, 2, 0, 0, None, None),
        ("approaches", "velocity", 2, 1, 1, 0, None, None),
        ("approaches", "distance", 2, 1, 0, 1, 7, 7),
    )


def test_conflicting_readings_compares_numeric_values_not_strings(run):
    documents = add_file_names(
        position("5", "junk"),
        position("5.9", "9", "0"),
        position("5", "1.50", "-0"),
        position("5", " 1.5", "0"),
        position("6", "1", "0.0"),
        position("6", "1.0", "-0.0"),
    )
    assert run(quality.conflicting_readings, position_docs=documents) == rows(
        (5, 3, 2, "f2", 2)
    )


def test_feed_overlap_counts_new_repeated_and_exclusive_keys(run):
    invalid_date_feed = {"near_earth_objects": {"x": [entry("a")]}}
    feeds = add_file_names(feed(d1="aab"), feed(d1="ac", d2="a"), invalid_date_feed)
    assert run(quality.feed_overlap, approach_feeds=feeds) == rows(
        ("f1", 2, 2, 0, 1), ("f2", 3, 2, 1, 2), ("f3", 0, 0, 0, 0)
    )


def test_ingestion_lag_of_exactly_one_hour_is_not_late(run):
    time_suffixes = ["T01:00:00.9", "T01:00:02", "T00:00:00", "T00:00:13", " 00:00:00"]
    stored = [
        make_reading(JUNE_FIRST_UNIX + n, ingestion_ts=f"2026-06-01{t}")
        for n, t in enumerate(time_suffixes)
    ]
    stored.append(make_reading(JUNE_FIRST_UNIX + SECONDS_PER_DAY))
    assert run(quality.ingestion_lag, stored_positions=stored) == rows(
        (june_date(1), 5, 1, 1, 10, 3601, 3601),
        (june_date(2), 1, 1, 0, None, None, None),
    )


def test_landed_coordinates_are_rounded_before_comparison(run):
    documents = add_file_names(
        position("1", "9999", "0"),
        position("1", "-1.0000005", "0"),
        position("2", "0.0000015", "0"),
        position("2", "0", "0"),
        position("3"),
    )
    stored = [make_reading(1, "-1.000001"), make_reading(2), make_reading(4)]
    assert run(
        quality.landed_vs_stored, position_docs=documents, stored_positions=stored
    ) == rows(
        (1, "same", "f2", 0, 0),
        (2, "differs", "f3", Decimal("0.000002"), 0),
        (3, "landed_only", "f5", None, None),
        (4, "stored_only", None, None, None),
    )


def test_stored_position_checks_accept_poles_and_antimeridian(run):
    stored = [
        make_reading(3599, 90, 180),
        make_reading(3600, "90.000001", "-180.000001", quadrant="NW"),
        make_reading(
            3601, timestamp_utc=to_utc_datetime(3601.5), hour_utc=0, quadrant="ne"
        ),
        make_reading(3602, hour_utc=None, quadrant=None),
    ]
    assert run(quality.stored_position_checks, stored_positions=stored) == rows(
        (3600, "latitude_range"),
        (3600, "longitude_range"),
        *((3601, problem) for problem in ("timestamp", "hour", "quadrant")),
        *((3602, problem) for problem in ("hour", "quadrant")),
    )


def test_null_warning_lead_times_are_excluded_from_cumulative_shares(run):
    stored = [
        make_approach("a", 1, is_hazardous=1, ingestion_ts="2026-06-02T00:00:00"),
        make_approach(
            "b", 3, is_hazardous=1, ingestion_ts="2026-06-01T23:59:59", distance_km=7
        ),
        make_approach(
            "c", 4, is_hazardous=1, ingestion_ts="2026-06-02T00:00:00", distance_km=5
        ),
        make_approach("d", 4, is_hazardous=1, ingestion_ts="2026-06-02"),
        make_approach("e", 2, is_hazardous=2, ingestion_ts="2026-06-02T12:00:00"),
    ]
    assert run(approaches.warning_time, stored_approaches=stored) == rows(
        (True, -1, 1, None, 0.333333),
        (True, 2, 2, 5, 1),
        (True, None, 1, None, None),
        (False, 0, 1, None, 1),
    )


def test_object_catalog_uses_latest_non_null_values_and_earliest_closest_date(run):
    stored = [
        make_approach(
            "7",
            1,
            name="old",
            diameter_km=1,
            distance_km=5,
            velocity_kms=9,
            is_hazardous=1,
        ),
        make_approach("7", 2, name="new", distance_km=5, velocity_kms=3),
        make_approach("7", 3),
        make_approach("07", 2, is_hazardous=2),
    ]
    assert run(approaches.object_catalog, stored_approaches=stored) == rows(
        ("7", "new", 3, june_date(1), june_date(3), 1, 5, june_date(1), 9, True),
        ("07", None, 1, june_date(2), june_date(2), None, None, None, None, False),
    )


def test_tied_distance_is_not_new_minimum_and_null_distance_yields_null_change(run):
    stored = [make_approach("a", 1), make_approach("b", 2)]
    stored += [
        make_approach("a", day, distance_km=km) for day, km in ((2, 5), (5, 5), (9, 4))
    ]
    assert run(approaches.return_intervals, stored_approaches=stored) == rows(
        ("a", june_date(2), 2, june_date(1), 1, None, True),
        ("a", june_date(5), 3, june_date(2), 3, 0, False),
        ("a", june_date(9), 4, june_date(5), 4, -1, True),
    )


def test_reverting_to_earlier_forecast_counts_as_revision(run):
    staged = [
        make_forecast(1, 9, 5.0),
        make_forecast(2, 1, 5.0),
        make_forecast(2, 2, math.nan),
    ]
    staged += [
        make_forecast(2, 3, 8.0),
        make_forecast(3, 1, 5.0),
        make_forecast(4, 1, 5.0, velocity_kms=2.0),
    ]
    assert run(approaches.forecast_revisions, staged_approaches=staged) == rows(
        ("a", june_date(9), 5, 3, 5, 5, 1, 2, 3)
    )


def test_final_forecast_is_selected_by_ingestion_time_then_batch(run):
    forecasts = [
        (1, 10.0, "10T00:00:00.5"),
        (2, 10.0, "10T00:00:00"),
        (3, 16.0, "07T23:59:59"),
    ]
    forecasts += [(4, 8.0, "07T00:00:00"), (5, 0.0, "11T00:00:00"), (6, 1.0, "12")]
    staged = [
        make_forecast(batch_id, 1, km, ingestion_ts=f"2026-06-{ts_suffix}")
        for batch_id, km, ts_suffix in forecasts
    ]
    assert run(approaches.forecast_error_by_lead, staged_approaches=staged) == rows(
        (-1, 1, 0, 0, 0, 0), (2, 2, 2, 4, 6, 0.4)
    )


def test_spikes_exceed_inbound_and_outbound_speed_threshold_across_midnight_and_antimeridian(
    run,
):
    longitudes = {-10: 179, -5: 181, 0: -179, 20: 179, 30: 177, 53: 179, 54: 0}
    stored = [
        make_reading(SECONDS_PER_DAY + second, 0, longitude)
        for second, longitude in longitudes.items()
    ]
    higher_speed, lower_speed = (
        round(2 * KM_PER_DEGREE / seconds, 6) for seconds in (10, 20)
    )
    assert run(track.position_spikes, stored_positions=stored) == rows(
        (SECONDS_PER_DAY, 0, -179, higher_speed, lower_speed),
        (SECONDS_PER_DAY + 20, 0, 179, lower_speed, higher_speed),
    )


def test_crossing_can_end_on_equator_and_span_exactly_ten_minutes(run):
    latitudes = {
        0: -1,
        600: 0,
        700: 1,
        1000: -1,
        1601: 1,
        3 * SECONDS_PER_DAY - 10: -1,
        3 * SECONDS_PER_DAY + 90: 3,
    }
    stored = [make_reading(second, latitude) for second, latitude in latitudes.items()]
    assert run(track.equator_crossings, stored_positions=stored) == rows(
        (0, 600, 600, None),
        (
            3 * SECONDS_PER_DAY - 10,
            3 * SECONDS_PER_DAY + 90,
            25,
            3 * SECONDS_PER_DAY + 15 - 600,
        ),
    )


def test_grid_cells_round_down_and_wrap_at_boundaries(run):
    stored = [
        make_reading(0, 90, 180),
        make_reading(10, 85, -180),
        make_reading(2 * SECONDS_PER_DAY, "89.9", "-175.1"),
    ]
    stored += [make_reading(5, "-0.1", 5), make_reading(6, 91, 0)]
    assert run(track.coverage_grid, stored_positions=stored) == rows(
        (85, -180, 3, 2, 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY - 10),
        (-5, 5, 1, 1, 5, None),
    )
