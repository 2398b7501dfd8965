"""Parsing and exact rounding of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Spark's cast alone would also accept Java literals such as 3.5d, 0x1p4 and NaN.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_DOUBLE_DIGITS = 15
_MAX_EXACT_INTEGER = 2.0**53


def is_finite(number: Column) -> Column:
    """Check that the number is not infinite or NaN (which Spark sorts highest). Nulls propagate."""
    return F.abs(number) < math.inf


def clamp(number: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(number, F.lit(lower)), F.lit(upper))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces. Returns null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_count(text: Column) -> Column:
    """Parse a count of one to nine digits. Returns null for any other input."""
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("long"))


def to_decimal(number: Column, target_type: DecimalType) -> Column:
    """Round a double's shortest decimal representation using HALF_UP. Returns null on overflow."""
    decimal = number.try_cast(target_type)
    if target_type.precision - target_type.scale <= _DOUBLE_DIGITS:
        return decimal
    # The cast uses the JVM's double-to-string conversion, which before Java 19 emits up to two
    # unnecessary digits for very large doubles.
    candidates = [F.round(decimal, scale).try_cast(target_type) for scale in (-2, -1)]
    shortest = F.coalesce(
        *(F.when(c.cast("double") == number, c) for c in candidates), decimal
    )
    return F.when(F.abs(number) < _MAX_EXACT_INTEGER, decimal).when(
        number.isNotNull(), shortest
    )


def rounded_mean(value: Column, scale: int) -> Column:
    """Aggregate a decimal column to its exact mean, rounded once using HALF_UP.

    ``avg`` rounds internally, causing double rounding. Truncating at one extra digit avoids this.
    """
    factor = 10 ** (scale + 1)
    truncated = F.call_function("div", F.sum(value) * factor, F.count(value))
    return F.round(truncated.cast("decimal(19,0)") / factor, scale)
