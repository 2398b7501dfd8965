"""Overlapping daily blocks of a time series, for operations with bounded lookback or lookahead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_day


def assign_day_blocks(
    df: DataFrame, second: str, lookback_s: int, lookahead_s: int = 0
) -> DataFrame:
    """Assign each row to its UTC day's ``block`` and copy it into the margins of nearby blocks.

    Each block then contains its rows' full lookback and lookahead, so blocks can be processed
    independently. ``is_margin`` flags the copies, which the caller drops afterwards. With one row
    per second, block size is bounded by one day plus its margins, regardless of table size.
    """
    timestamp = F.col(second)
    blocks = F.sequence(
        epoch_day(timestamp - lookahead_s), epoch_day(timestamp + lookback_s)
    )
    return df.withColumn("block", F.explode(blocks)).withColumn(
        "is_margin", F.col("block") != epoch_day(timestamp)
    )
