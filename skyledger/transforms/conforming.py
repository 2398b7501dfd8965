"""Cast clean rows to the storage types and validate them against the table constraints.

Constraints are checked on the clean values. Casting to decimal is the expensive step, so a load
can defer it until duplicates and existing keys have been filtered out.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from skyledger.datasets import Dataset, Field
from skyledger.functions.numbers import to_decimal
from skyledger.functions.times import whole_second


def blanks_as_null(df: DataFrame) -> DataFrame:
    """Normalize missing values by replacing NaN and empty strings with null."""
    return df.withColumns(
        {f.name: _null_if_blank(F.col(f.name), f.dataType) for f in df.schema}
    )


def conform(df: DataFrame, dataset: Dataset, keep: Sequence[str] = ()) -> DataFrame:
    """Conform clean rows to the table's column order and types, with any ``keep`` columns first."""
    return df.select(
        *keep, *(_to_stored_value(field).alias(field.name) for field in dataset.fields)
    )


def stored_key(dataset: Dataset) -> dict[str, Column]:
    """Return expressions that convert a clean row's key columns to their stored values."""
    return {name: _to_stored_value(dataset.field(name)) for name in dataset.key}


@cache
def fits(dataset: Dataset) -> Column:
    """Return a non-null boolean column that is true when a clean row meets all constraints."""
    return F.coalesce(*(_violation_reason(field) for field in dataset.fields)).isNull()


@cache
def violations(dataset: Dataset) -> Column:
    """Return a ``(column_name, reason)`` struct per violation: missing, too_large or too_long."""
    column_names = F.lit([field.name for field in dataset.fields]).alias("column_name")
    reasons = F.array(*(_violation_reason(field) for field in dataset.fields)).alias(
        "reason"
    )
    return F.filter(
        F.arrays_zip(column_names, reasons), lambda check: check["reason"].isNotNull()
    )


@cache
def _to_stored_value(field: Field) -> Column:
    value = F.col(field.name)
    match field.stored_type:
        case LongType():
            return whole_second(value)
        case TimestampType():
            return F.timestamp_seconds(F.unix_seconds(value))
        case DecimalType():
            return to_decimal(value, field.stored_type)
        case IntegerType() if isinstance(field.clean_type, BooleanType):
            return F.when(value, 1).otherwise(0)
    return _null_if_blank(value, field.clean_type)


def _null_if_blank(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return F.nanvl(value, F.lit(None))
    if isinstance(data_type, StringType):
        return F.when(value != "", value)
    return value


@cache
def _violation_reason(field: Field) -> Column:
    value = _null_if_blank(F.col(field.name), field.clean_type)
    stored_type = field.stored_type
    match stored_type:
        case DecimalType():
            # The smallest magnitude that overflows the decimal precision after rounding.
            overflow_bound = 10 ** (
                stored_type.precision - stored_type.scale
            ) - Decimal(5).scaleb(-stored_type.scale - 1)
            reason = F.when(F.abs(value) >= float(overflow_bound), "too_large")
        case IntegerType() if field.limit:
            reason = F.when(F.abs(value.cast("long")) >= 10**field.limit, "too_large")
        case StringType():
            reason = F.when(F.length(field.name) > field.limit, "too_long")
        case _:
            reason = F.lit(None)
    if not field.required:
        return reason
    required_value = whole_second(value) if isinstance(stored_type, LongType) else value
    return F.when(F.isnull(required_value), "missing").otherwise(reason)
