"""Helpers for applying Arrow UDFs to text columns and adding the results to a DataFrame."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.llm.arrays import chunk_slices

# Processing a text uses many times its size in memory, so batches are split into chunks this large.
CHUNK_BYTES = 2**19


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type to Arrow. Parsing needs the session, so call this on the driver."""
    return to_arrow_type(DataType.fromDDL(ddl))


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch):
                yield func(batch[chunk_slice].to_pylist())

    return F.arrow_udf(apply_in_chunks, return_type)(utf8(text))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
