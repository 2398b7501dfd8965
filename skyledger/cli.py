"""Run one of the library's jobs. Locations may be any path or URI that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.analyses.approaches import feed_window
from skyledger.datasets import (
    APPROACHES,
    DATASETS,
    FEED_WINDOW_DAYS,
    POSITIONS,
    RESPONSE_SCHEMA,
    Dataset,
)
from skyledger.jobs import (
    extract,
    full_run,
    history,
    load,
    maintenance,
    report,
    transform,
    warehouse,
)
from skyledger.plans.catalog import named_queries
from skyledger.session import session_builder
from skyledger.sources import clean_csv, landing, services
from skyledger.sources.database import Database
from skyledger.sources.tables import curated_table
from skyledger.sources.targets import DatabaseTarget, ParquetTarget
from skyledger.streaming import alerts, monitors
from skyledger.streaming.loading import append_new_rows
from skyledger.streaming.running import StreamRunner, await_all

logger = logging.getLogger(__name__)

_OPTIONS = {
    "data": "the landing folder, which also holds the clean CSV outputs",
    "tables": "the folder of the curated tables",
    "output": "where the result is written",
    "responses": "a Parquet table of responses to use instead of asking the services",
    "quarantine": "where unusable responses are kept",
    "staged": "CSV files of staged approaches, with batch_id and line_no",
    "progress": "where the streams save their progress",
    "every": "keep running at this interval, such as '1 hour'",
    "month": "the month, as yyyy-MM",
    "run_date": "the first day of the feed's window, as yyyy-MM-dd; today in UTC by default",
    "warehouse_names": "name the analyses and their columns as the warehouse's reports do",
    "strict": "load nothing of a batch or run in which any row doesn't fit",
    "name": "the query, as the 'queries' command lists it",
    "snapshot": "the folder of the snapshot's Parquet tables",
}


def _run(
    spark: SparkSession,
    data: str,
    tables: str | None = None,
    output: str | None = None,
    responses: str | None = None,
    quarantine: str | None = None,
    run_date: str | None = None,
    strict: bool = False,
) -> bool:
    """Run the hourly pipeline: fetch, land, clean and, if a target is set, load and report."""
    database = (
        _get_database(spark) if strict and not tables else Database.from_settings(spark)
    )
    target = tables or (database and DatabaseTarget(database, data))
    responses_df = _fetch_responses(spark, responses, quarantine, run_date)
    if strict:
        rejections = full_run.process_runs(responses_df, data, target, output)
        _show(rejections)
        load_ok = rejections.isEmpty()
    else:
        _show(full_run.process_responses(responses_df, data, target, output))
        load_ok = True
    report_ok = not (target and output) or _all_statuses_ok(
        report.read_status(spark, output)
    )
    return _all_feeds_responded(responses_df) and load_ok and report_ok


def _extract(
    spark: SparkSession,
    data: str,
    responses: str | None = None,
    quarantine: str | None = None,
    run_date: str | None = None,
) -> bool:
    """Poll both APIs and write the responses to the landing folder."""
    responses_df = _fetch_responses(spark, responses, quarantine, run_date)
    for dataset in DATASETS:
        extract.land_responses(responses_df, data, dataset)
    return _all_feeds_responded(responses_df)


def _replay(spark: SparkSession, data: str, responses: str) -> bool:
    """Replay recorded requests offline and land the first valid response for each."""
    requests = extract.replay_requests(
        spark.read.schema(RESPONSE_SCHEMA).parquet(responses), data
    )
    _show(requests.groupBy("feed", "status").count())
    return requests.filter("status = 'failed'").isEmpty()


def _transform(spark: SparkSession, data: str) -> None:
    """Clean all landed documents and write the two CSV outputs."""
    _show(transform.clean_documents(spark, data))


def _load(spark: SparkSession, data: str, tables: str, strict: bool = False) -> bool:
    """Load the two CSV outputs into the curated tables."""
    staged = _read_clean_outputs(spark, data)
    if strict:
        batches = load.load_whole_batches(staged, tables)
        _show(batches)
        return batches.filter("unfit_rows > 0").isEmpty()
    for dataset, df in staged.items():
        load.load_staged(df, tables, dataset)
    return True


def _load_database(spark: SparkSession, data: str, strict: bool = False) -> bool:
    """Load the two CSV outputs into the configured database; log rejected rows next to the CSVs."""
    try:
        load.load_database(
            _read_clean_outputs(spark, data), _get_database(spark), data, strict
        )
    except load.UnfitRows as exc:
        logger.error("%s", exc)
        return False
    return True


def _report(
    spark: SparkSession,
    output: str,
    tables: str | None = None,
    warehouse_names: bool = False,
) -> bool:
    """Write the JSON report from the curated tables if given, otherwise from the database."""
    read_table = _get_table_reader(spark, tables)
    return _all_statuses_ok(
        report.write_report(spark, read_table, output, warehouse_names)
    )


def _upcoming(spark: SparkSession, tables: str, run_date: str | None = None) -> None:
    """Show the closest stored approaches in the run date's feed window."""
    start = _parse_run_date(run_date).date()
    table = curated_table(spark, tables, APPROACHES).settled()
    approaches = feed_window(
        table.read_days(start, start + timedelta(FEED_WINDOW_DAYS)), start
    )
    _show(approaches.orderBy(approaches.distance_km.asc_nulls_last()))


def _sql(spark: SparkSession, output: str, tables: str | None = None) -> None:
    """Run the five analyses as SQL, using the warehouse's table and column names."""
    warehouse.register_views(_get_table_reader(spark, tables))
    for result in warehouse.run_script(spark, warehouse.read_standard_script(), output):
        _show(result)


def _process(
    spark: SparkSession, data: str, output: str, tables: str | None = None
) -> bool:
    """Load newly landed documents into the tables or the database, and refresh the report."""
    target = tables or DatabaseTarget(_get_database(spark), data)
    full_run.process_documents(spark, data, target, output)
    return _all_statuses_ok(report.read_status(spark, output))


def _stream(
    spark: SparkSession, data: str, tables: str, progress: str, every: str | None = None
) -> None:
    """Incrementally load the documents that landed since the last checkpoint."""

    def start_query(dataset: Dataset) -> StreamingQuery:
        runner = StreamRunner(f"{progress}/{dataset.name}", every)
        return append_new_rows(
            landing.stream_documents(spark, data, dataset), tables, dataset, runner
        )

    await_all([start_query(dataset) for dataset in DATASETS])


def _monitor(
    spark: SparkSession, data: str, output: str, progress: str, every: str | None = None
) -> None:
    """Update the hourly reading counts and the tracking sessions."""
    documents = landing.stream_documents(spark, data, POSITIONS)
    hourly_query = monitors.aggregate_hourly(
        documents, f"{output}/hours", StreamRunner(f"{progress}/hours", every)
    )
    sessions_query = monitors.track_sessions(
        documents, f"{output}/sessions", StreamRunner(f"{progress}/sessions", every)
    )
    await_all([hourly_query, sessions_query])


def _alert(
    spark: SparkSession,
    staged: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Emit alerts for hazardous objects that are new or have a new minimum miss distance."""
    staged_df = clean_csv.stream_staged_csv(spark, staged, APPROACHES)
    await_all(
        [
            alerts.emit_alerts(
                staged_df, output, StreamRunner(f"{progress}/alerts", every)
            )
        ]
    )


def _backfill(spark: SparkSession, data: str) -> bool:
    """Fetch and land the date ranges that no landed feed covers."""
    feeds = landing.read_documents(spark, data, APPROACHES)
    windows = extract.backfill_feeds(feeds, services.feed_service(), data)
    _show(windows)
    return windows.filter("status = 'failed'").isEmpty()


def _archive(spark: SparkSession, data: str, output: str) -> None:
    """Archive the landed documents by day."""
    maintenance.archive_landing(spark, data, output)


def _compact(spark: SparkSession, tables: str) -> None:
    """Compact the small files that hourly loads leave in the curated tables."""
    for dataset in DATASETS:
        months = curated_table(spark, tables, dataset).ensure().compact()
        logger.info(
            "Compacted %s: %s", dataset.name, ", ".join(months) or "nothing to do"
        )


def _rebuild(spark: SparkSession, data: str, tables: str, month: str) -> None:
    """Overwrite one month of the curated approaches by reprocessing the landed feeds."""
    maintenance.reprocess_month(
        landing.read_documents(spark, data, APPROACHES), tables, month
    )


def _merge(spark: SparkSession, staged: str, tables: str) -> None:
    """Upsert the latest staged forecasts into the curated approaches table."""
    staged_df = clean_csv.read_staged_csv(spark, staged, APPROACHES)
    _show(
        maintenance.merge_latest_forecasts(staged_df, tables).groupBy("action").count()
    )


def _history(spark: SparkSession, staged: str, output: str) -> None:
    """Extend the forecast history table with newer batches."""
    history.extend_history(clean_csv.read_staged_csv(spark, staged, APPROACHES), output)


def _query(
    spark: SparkSession, name: str, snapshot: str, output: str | None = None
) -> None:
    """Run a named query on a snapshot; save its result as Parquet or show its first rows."""
    query = named_queries().get(name)
    if query is None:
        raise SystemExit(f"There is no query named {name}")
    result = query(spark, snapshot)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


# Each handler's parameters become its CLI options. A handler returns False on partial failure.
_COMMANDS: dict[str, Callable[..., bool | None]] = {
    "run": _run,
    "extract": _extract,
    "replay": _replay,
    "transform": _transform,
    "load": _load,
    "load-database": _load_database,
    "report": _report,
    "upcoming": _upcoming,
    "sql": _sql,
    "process": _process,
    "stream": _stream,
    "monitor": _monitor,
    "alert": _alert,
    "backfill": _backfill,
    "archive": _archive,
    "compact": _compact,
    "rebuild": _rebuild,
    "merge": _merge,
    "history": _history,
    "query": _query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in named_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    return int(_COMMANDS[command](spark, **options) is False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                action="store_true" if parameter.default is False else "store",
                required=parameter.default is parameter.empty,
                help=_OPTIONS[parameter.name],
            )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _parse_run_date(run_date: str | None) -> datetime:
    if run_date is None:
        return datetime.now(timezone.utc)
    return datetime.combine(date.fromisoformat(run_date), time(), timezone.utc)


def _fetch_responses(
    spark: SparkSession,
    responses: str | None,
    quarantine: str | None,
    run_date: str | None,
) -> DataFrame:
    if responses:
        responses_df = spark.read.schema(RESPONSE_SCHEMA).parquet(responses)
    else:
        api_services = [services.position_service(), services.feed_service()]
        responses_df = extract.poll(spark, api_services, _parse_run_date(run_date))
    if quarantine:
        extract.quarantine_responses(responses_df, quarantine)
    return responses_df


def _all_feeds_responded(responses: DataFrame) -> bool:
    if failed_feeds := extract.silent_feeds(responses):
        logger.error("No usable response from: %s", ", ".join(failed_feeds))
    return not failed_feeds


def _read_clean_outputs(spark: SparkSession, data: str) -> dict[Dataset, DataFrame]:
    return {
        dataset: clean_csv.read_clean_batch(
            spark, transform.clean_path(data, dataset), dataset
        )
        for dataset in DATASETS
    }


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit("No database is configured: set SKYLEDGER_JDBC_URL")
    return database


def _get_table_reader(
    spark: SparkSession, tables: str | None
) -> Callable[[Dataset], DataFrame]:
    return ParquetTarget(spark, tables).read if tables else _get_database(spark).read


def _all_statuses_ok(status_df: DataFrame) -> bool:
    _show(status_df)
    return status_df.filter("status != 'ok'").isEmpty()


def _show(df: DataFrame) -> None:
    df.show(truncate=False)
