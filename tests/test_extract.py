"""Tests for fetching and landing feeds, run offline with fake responses and a dummy API key."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from skyledger.cli import main
from skyledger.datasets import APPROACHES, RESPONSE_SCHEMA
from skyledger.plans import ingestion
from skyledger.sources import services
from skyledger.sources.landing import read_documents, read_texts
from tests.awkward import to_utc_datetime, write_snapshot
from tests.comparing import to_tuples
from tests.rows import JUNE_FIRST_UNIX, entry, create_df, position


def responses(spark, *status_body_pairs):
    defaults = {
        "feed": "position",
        "run_at": to_utc_datetime(JUNE_FIRST_UNIX),
        "fetched_at": to_utc_datetime(JUNE_FIRST_UNIX + 0.25),
    }
    rows = [
        {
            **defaults,
            "response_id": response_id,
            "attempt": 1,
            "http_status": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(status_body_pairs)
    ]
    return create_df(spark, rows, RESPONSE_SCHEMA)


def make_flaky_feed(log_path: Path) -> services.Service:
    """Build a fake feed that logs its calls and returns HTTP 429 on each window's first request.

    Requests for the window starting on 18 June never get a response.
    """

    def append_to_log(line):
        with log_path.open("a") as log_file:
            print(line, file=log_file)

    def fake_get(url, timeout_s):
        is_retry = url in log_path.read_text()
        append_to_log(url)
        if "start_date=2026-06-18" in url:
            return None, None
        return (200, '{"near_earth_objects": {}}') if is_retry else (429, "slow down")

    log_path.touch()
    return replace(
        services.feed_service("https://feed.invalid"), get=fake_get, sleep=append_to_log
    )


def make_echo_feed(sleep=lambda _: None) -> services.Service:
    """Build a fake feed that returns an empty object list for each day in the requested window."""

    def fake_get(url, timeout_s):
        start_ordinal = date.fromisoformat(
            parse_qs(urlsplit(url).query)["start_date"][0]
        ).toordinal()
        objects_by_date = {
            str(date.fromordinal(day)): []
            for day in range(start_ordinal, start_ordinal + 8)
        }
        return 200, json.dumps({"near_earth_objects": objects_by_date})

    return replace(
        services.feed_service("https://feed.invalid"), get=fake_get, sleep=sleep
    )


def test_backfill_query_fetches_when_feed_url_is_configured(
    spark, tmp_path, monkeypatch
):
    objects_by_date = {"2026-06-01": [], "2026-06-03": []}
    write_snapshot(
        tmp_path,
        {"approach_feeds": [{"file_name": "a", "near_earth_objects": objects_by_date}]},
    )
    monkeypatch.setattr(ingestion, "feed_service", lambda url: make_echo_feed())
    session = spark.newSession()
    session.conf.set(ingestion.FEED_URL_SETTING, "https://feed.invalid")
    assert to_tuples(ingestion.fetch_feed_windows(session, str(tmp_path))) == [
        (date(2026, 6, 2), date(2026, 6, 9), 1, "landed")
    ]


def test_extract_requests_window_for_past_run_date(spark, tmp_path, monkeypatch):
    feed_stub = make_echo_feed()
    position_stub = replace(services.position_service(), get=lambda *_: (200, "{}"))
    monkeypatch.setattr(services, "feed_service", lambda: feed_stub)
    monkeypatch.setattr(services, "position_service", lambda: position_stub)
    assert main(["extract", "--data", str(tmp_path), "--run-date", "2024-02-25"]) == 0
    (document,) = read_documents(spark, str(tmp_path), APPROACHES).collect()
    assert sorted(document.near_earth_objects)[::7] == ["2024-02-25", "2024-03-03"]
