"""Expose the curated tables to SQL users under the warehouse's table and column names."""

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.datasets import DATASETS, Dataset
from skyledger.session import map_concurrently


def register_views(read_table: Callable[[Dataset], DataFrame]) -> None:
    """Register the temporary views ``ISS_POSITIONS`` and ``NEO_OBJECTS``."""
    for dataset in DATASETS:
        renamed_df = read_table(dataset).withColumnsRenamed(dataset.to_warehouse_names)
        renamed_df.createOrReplaceTempView(dataset.warehouse_name)


def read_standard_script() -> str:
    """Read the SQL script for the five standard analyses over the warehouse views."""
    return (
        files(__package__)
        .joinpath("warehouse_analyses.sql")
        .read_text(encoding="utf-8")
    )


def run_script(spark: SparkSession, script: str, output_dir: str) -> list[DataFrame]:
    """Run a SQL script whose queries are each terminated by a semicolon at the end of a line.

    Results are written as Parquet to ``result_1``, ``result_2``, ..., then read back and returned.
    Part files are numbered in row order, but reading multiple files does not preserve that order.
    """
    statements = filter(str.strip, re.split(r";[ \t]*$", script, flags=re.MULTILINE))
    results = [spark.sql(statement) for statement in statements]

    def write_result(query_no: int) -> DataFrame:
        path = f"{output_dir}/result_{query_no}"
        result_df = results[query_no - 1]
        result_df.write.parquet(path, mode="overwrite")
        return spark.read.schema(result_df.schema).parquet(path)

    return map_concurrently(spark, write_result, range(1, len(results) + 1))
