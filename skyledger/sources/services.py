"""Clients for the position and close-approach APIs that return responses as DataFrames."""

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, FEED_WINDOW_DAYS, POSITIONS
from skyledger.functions.times import HOUR

# Public endpoints, plus the feed's shared demo key and its hourly rate limit.
POSITION_URL = "http://api.open-notify.org/iss-now.json"
FEED_URL = "https://api.nasa.gov/neo/rest/v1/feed"
DEMO_API_KEY = "DEMO_KEY"
DEMO_REQUESTS_PER_HOUR = 30

API_KEY_VARIABLE = "SKYLEDGER_API_KEY"

HttpResponse = tuple[int | None, str | None]


def http_get(url: str, timeout_s: float) -> HttpResponse:
    """Send a GET request and return ``(status, body)``, or ``(None, None)`` on no response."""
    try:
        try:
            response = urlopen(url, timeout=timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """A rate-limited API client. ``get`` can be replaced with another HTTP client."""

    feed: str
    url: str
    timeout_s: float
    requests_per_hour: float
    api_key: str | None = field(default=None, repr=False)
    get: Callable[[str, float], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    @property
    def pause_s(self) -> float:
        return HOUR / self.requests_per_hour

    def request_url(self, run_at: datetime) -> str:
        """Build a run's URL. The feed takes a date range; the position API takes no parameters."""
        if self.feed != APPROACHES.feed:
            return self.url
        start_date = run_at.date()
        end_date = start_date + timedelta(FEED_WINDOW_DAYS)
        query = urlencode(
            {"start_date": start_date, "end_date": end_date, "api_key": self.api_key}
        )
        return f"{self.url}?{query}"

    def request(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        """Fetch one response per ``run_at``. Each evaluation of the result calls the API again.

        The rate limit is shared by all callers, so a single task sends the requests sequentially.
        """

        def fetch_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            run_times = (
                run_unix for batch in batches for run_unix in batch["run_unix"].tolist()
            )
            for index, run_unix in enumerate(run_times):
                if index:
                    self.sleep(self.pause_s)
                url = self.request_url(datetime.fromtimestamp(run_unix, timezone.utc))
                status, body = self.get(url, self.timeout_s)
                yield pd.DataFrame([(run_unix, time.time_ns() // 1000, status, body)])

        responses_df = (
            runs_df.select(F.unix_seconds("run_at").alias("run_unix"))
            .repartition(1)
            .sortWithinPartitions("run_unix")
            .mapInPandas(
                fetch_responses,
                "run_unix long, fetched_us long, http_status int, body string",
            )
        )
        digest = F.xxhash64(F.lit(self.feed), "run_unix", "fetched_us")
        return responses_df.select(
            F.shiftrightunsigned(digest, 1).alias("response_id"),
            F.lit(self.feed).alias("feed"),
            F.timestamp_seconds("run_unix").alias("run_at"),
            F.lit(attempt).alias("attempt"),
            F.timestamp_micros("fetched_us").alias("fetched_at"),
            "http_status",
            "body",
        )


def position_service(url: str = POSITION_URL) -> Service:
    return Service(POSITIONS.feed, url, timeout_s=10, requests_per_hour=HOUR)


def feed_service(
    url: str = FEED_URL, requests_per_hour: float = DEMO_REQUESTS_PER_HOUR
) -> Service:
    """Create the close-approach client using ``SKYLEDGER_API_KEY``, or the demo key if unset."""
    api_key = os.environ.get(API_KEY_VARIABLE, DEMO_API_KEY)
    return Service(APPROACHES.feed, url, 30, requests_per_hour, api_key)
