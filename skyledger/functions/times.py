"""UTC date arithmetic on epoch seconds, and parsing and formatting of feed timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Epoch values at or above this limit are assumed to be in milliseconds or corrupt.
EPOCH_LIMIT = 9e9

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_INGESTION_TS_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?\z"
)
_APPROACH_TS_PATTERN = (
    rf"\A{_YEAR_PATTERN}-(?:{'|'.join(_MONTHS)})-\d\d {_HOUR_MINUTE_PATTERN}\z"
)


def whole_second(epoch: Column) -> Column:
    """Truncate an epoch to whole seconds. Returns null if negative, NaN or implausibly large."""
    return F.when((epoch >= 0) & (epoch < EPOCH_LIMIT), epoch.try_cast("long"))


def epoch_day(second: Column) -> Column:
    """Convert epoch seconds to UTC days since 1970-01-01."""
    return F.floor(second / DAY)


def date_from_epoch_day(day: Column) -> Column:
    return F.date_from_unix_date(day.try_cast("int"))


def utc_date(second: Column) -> Column:
    return date_from_epoch_day(epoch_day(second))


def utc_hour(second: Column) -> Column:
    return F.pmod(F.floor(second / HOUR), F.lit(24)).cast("int")


def date_to_epoch_seconds(date: Column) -> Column:
    return F.unix_date(date).cast("long") * DAY


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Returns null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_ingestion_time(text: Column) -> Column:
    """Parse a timestamp formatted by :func:`ingestion_text`. Returns null for any other input."""
    return F.when(
        text.rlike(_INGESTION_TS_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def days_ahead(date: Column, ingestion_ts: Column) -> Column:
    """Return the days from ingestion to ``date``, or null if ``ingestion_ts`` cannot be parsed."""
    ingestion_date = F.when(
        ingestion_ts.rlike(_INGESTION_TS_PATTERN), ingestion_ts.try_cast("date")
    )
    return F.datediff(date, ingestion_date)


def parse_approach_second(text: Column) -> Column:
    """Parse a UTC time formatted exactly like ``2026-Jun-30 04:15`` to epoch seconds, else null."""
    month = (F.instr(F.lit("".join(_MONTHS)), F.substring(text, 6, 3)) + 2) / 3
    date_str = F.concat_ws(
        "-", F.substring(text, 1, 4), month.cast("int"), F.substring(text, 10, 2)
    )
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (13, 16))
    epoch_seconds = (
        date_to_epoch_seconds(date_str.try_cast("date"))
        + hours * HOUR
        + minutes * MINUTE
    )
    return F.when(text.rlike(_APPROACH_TS_PATTERN), epoch_seconds)


def format_microseconds(instant: Column) -> Column:
    """Format a timestamp's microseconds as six zero-padded digits."""
    return F.lpad(
        F.pmod(F.unix_micros(instant), F.lit(1_000_000)).cast("string"), 6, "0"
    )


def ingestion_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, omitting a zero fraction."""
    fraction = F.nullif(format_microseconds(instant), F.lit("000000"))
    return F.when(
        instant.isNotNull(),
        F.concat_ws(
            ".", F.translate(_format_utc_timestamp(instant), " ", "T"), fraction
        ),
    )


def batch_stamp(instant: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, as used in landing file names."""
    return F.translate(_format_utc_timestamp(instant), " -:", "_")


def _format_utc_timestamp(instant: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC; ``date_format`` would use the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")
