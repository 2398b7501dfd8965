"""Read and write the landing zone. File and folder names identify the dataset.

Documents are stored in either or both of two layouts:

* single files such as ``iss_raw_20260601_000001.json``, at any depth, containing one document
  (optionally pretty-printed) or JSON Lines;
* bundles ``part-*.txt`` under ``iss_raw/``, where each line is ``{"file_name": ..., "document":
  {...}}``. The jobs write this layout because it produces fewer, splittable files.

In both layouts each document has a ``file_name``, which sorts in arrival order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from skyledger import storage
from skyledger.datasets import DATASETS, Dataset
from skyledger.functions import json_text
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.operators.lookup import can_broadcast
from skyledger.session import range_partition_and_sort
from skyledger.sources.text_lines import with_places

Reader = DataFrameReader | DataStreamReader

# JSON Lines files up to this size are not worth splitting.
WHOLE_FILE_BYTES = 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BUNDLE_PATTERN = "part-*.txt"
_BYTES_PER_BLOCK_ROW = 2048


def bundle_folder(data_dir: str, dataset: Dataset) -> str:
    return f"{data_dir}/{dataset.raw_name}"


def append_bundles(
    texts: DataFrame, data_dir: str, dataset: Dataset, partition_by: Sequence[str] = ()
) -> None:
    """Append single-line JSON strings in ``document`` with their ``file_name`` and any lineage.

    Bundles are range-partitioned by file name, and streams consume them in range order.
    """
    _write_bundles(
        range_partition_and_sort(texts, ["file_name"]), data_dir, dataset, partition_by
    )


def append_documents(documents: DataFrame, data_dir: str, dataset: Dataset) -> None:
    """Like :func:`append_bundles`, for typed rows. Sorts first so rows are serialized only once."""
    json_df = to_json_texts(range_partition_and_sort(documents, ["file_name"]), dataset)
    _write_bundles(json_df, data_dir, dataset, ())


def to_json_texts(documents: DataFrame, dataset: Dataset) -> DataFrame:
    """Serialize typed documents to JSON, returning ``(file_name, document)``."""
    json_col = F.to_json(
        F.struct(*dataset.document_schema.names), {"ignoreNullFields": "false"}
    )
    return documents.select("file_name", json_col.alias("document"))


def list_landed_files(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """List ``(path, length, modified_us)`` for files in both layouts without opening them."""
    files_df = _with_layout_options(spark.read, dataset).load(
        data_dir, "binaryFile", _BINARY_FILE_SCHEMA
    )
    return files_df.filter(_is_single_file() | _is_bundle(dataset)).select(
        "path", "length", F.unix_micros("modificationTime").alias("modified_us")
    )


def read_documents(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    lineage: Sequence[StructField] = (),
    modified_from_us: int | None = None,
) -> DataFrame:
    """Read landed documents with ``file_name`` and the ``lineage`` fields stored in bundles.

    Files last modified before ``modified_from_us`` are not opened. Raises ``FileNotFoundError``
    if the dataset has no files at all. A malformed file fails the job that reads it.
    """
    file_filter = F.lit(True)
    if modified_from_us is not None:
        since = F.timestamp_micros(F.lit(modified_from_us))
        file_filter = F.col("_metadata.file_modification_time") >= since
    landed_df = _read(
        spark, data_dir, dataset, dataset.document_schema, lineage, file_filter
    )
    return landed_df.select(
        "file_name", *(field.name for field in lineage), "document.*"
    )


def read_texts(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read ``(file_name, document)`` with documents as single-line JSON, keeping unknown fields."""
    return _read(spark, data_dir, dataset, StringType(), (), F.lit(True))


def stream_documents(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    files_per_batch: int | None = storage.FILES_PER_BATCH,
) -> DataFrame:
    """Streaming version of :func:`read_documents` that processes files in arrival order.

    The readers for the two layouts advance through the same file listing in lockstep, each opening
    only its own files. The listing also includes the other dataset's bundles. Single files are
    always read whole.
    """

    def create_reader() -> DataStreamReader:
        return _with_layout_options(
            storage.file_stream(spark, files_per_batch), dataset
        )

    storage.make_folder(spark, data_dir)
    files_df = (
        create_reader()
        .load(data_dir, "binaryFile", _BINARY_FILE_SCHEMA)
        .filter(_is_single_file())
    )
    single_file_df = _split_files(files_df, dataset.document_schema)
    bundled_df = _read_bundles(
        create_reader(), data_dir, dataset.document_schema, (), _is_bundle(dataset)
    )
    return single_file_df.unionByName(bundled_df).select("file_name", "document.*")


def _write_bundles(
    texts: DataFrame, data_dir: str, dataset: Dataset, partition_by: Sequence[str]
) -> None:
    lineage_cols = [
        name for name in texts.columns if name not in ("document", *partition_by)
    ]
    json_prefix = F.rtrim(F.to_json(F.struct(*lineage_cols)), F.lit("}"))
    line = F.concat(json_prefix, F.lit(',"document":'), "document", F.lit("}"))
    writer = texts.select(line.alias("line"), *partition_by).write.partitionBy(
        *partition_by
    )
    with storage.ordered_delivery(
        texts.sparkSession, bundle_folder(data_dir, dataset)
    ) as staging_path:
        writer.text(staging_path)


def _read(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    document_type: StructType | StringType,
    lineage: Sequence[StructField],
    wanted: Column,
) -> DataFrame:
    null_lineage = {field.name: F.lit(None).cast(field.dataType) for field in lineage}
    single_file_dfs = _read_single_files(
        spark, data_dir, dataset, document_type, wanted
    )
    layout_dfs = [df.withColumns(null_lineage) for df in single_file_dfs]
    folder = bundle_folder(data_dir, dataset)
    if any(storage.list_names(spark, folder)):
        layout_dfs.append(
            _read_bundles(spark.read, folder, document_type, lineage, wanted)
        )
    if not layout_dfs:
        raise FileNotFoundError(f"No {dataset.raw_name} documents in {data_dir}")
    return reduce(DataFrame.unionByName, layout_dfs)


def _read_single_files(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    document_type: StructType | StringType,
    wanted: Column,
) -> list[DataFrame]:
    """Return separate document DataFrames for files read whole and files read line by line."""
    # Skip the recursive listing if the folder has only job output, as it would relist every bundle.
    job_output_dirs = {name for ds in DATASETS for name in (ds.raw_name, ds.clean_name)}
    if all(name in job_output_dirs for name in storage.list_names(spark, data_dir)):
        return []

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            pathGlobFilter=_single_file_pattern(dataset), recursiveFileLookup=True
        )

    files_df = create_reader().load(data_dir, "binaryFile", _BINARY_FILE_SCHEMA)
    if not (file_count := storage.count_input_files(files_df)):
        return []
    # Spark skips empty files. Aggregating the sizes of the rest doesn't open them.
    size_stats_df = files_df.agg(F.count("*"), F.sum("length"), F.max("length"))
    non_empty_count, total_bytes, max_file_bytes = size_stats_df.first()
    if non_empty_count < file_count:
        raise ValueError(
            f"Malformed JSON in {data_dir}: a {dataset.raw_name} file is empty"
        )
    if max_file_bytes <= WHOLE_FILE_BYTES:
        return [_split_files(files_df.filter(wanted), document_type)]

    file_size = F.col("_metadata.file_size")
    lines_df = (
        create_reader()
        .text(data_dir, lineSep="\n")
        .filter(wanted & (file_size > WHOLE_FILE_BYTES))
    )
    threshold_bytes = _max_multiline_file_size(lines_df) or WHOLE_FILE_BYTES
    broadcast_blocks = can_broadcast(
        spark, total_bytes // WHOLE_FILE_BYTES * _BYTES_PER_BLOCK_ROW
    )
    return [
        _split_files(
            files_df.filter(wanted & (file_size <= threshold_bytes)), document_type
        ),
        _parse_lines(
            lines_df.filter(file_size > threshold_bytes),
            document_type,
            broadcast_blocks,
        ),
    ]


def _max_multiline_file_size(lines_df: DataFrame) -> int | None:
    """Return the size of the largest multi-line JSON file, or None if there is none.

    A file whose first non-blank line is not a JSON object is multi-line and must be read whole.
    """
    line_order = F.monotonically_increasing_id().alias("place")
    return (
        lines_df.filter(
            (F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"\S")
        )
        .select("_metadata.file_path", "_metadata.file_size", "value", line_order)
        .groupBy("file_path", "file_size")
        .agg(F.min_by("value", "place").alias("first"))
        .filter(~json_text.is_json_object(F.col("first")))
        .agg(F.max("file_size"))
        .first()[0]
    )


def _parse_lines(
    lines_df: DataFrame, document_type: StructType | StringType, broadcast_blocks: bool
) -> DataFrame:
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    text = F.col("value")
    indexed_df = with_places(
        lines_df.filter(text.rlike(r"\S")), file_window, broadcast_blocks
    )
    parsed = _parse_document(text, F.col("file_name"), F.col("place"), document_type)
    validated = F.when(json_text.is_json_object(text), parsed).otherwise(
        _raise_malformed_json("file_path")
    )
    return indexed_df.select(with_pushdown_barrier(validated))


def _split_files(
    files_df: DataFrame, document_type: StructType | StringType
) -> DataFrame:
    """Split whole files into one row per document.

    Spark's multi-line JSON reader would silently skip all but the first document in a file.
    """
    text = F.col("content").cast("string")
    name = F.col("_metadata.file_name")
    lines = F.regexp_extract_all(text, F.lit(r"\S[^\n]*"), 0)
    json_docs = (
        F.when(json_text.is_json_object(text), F.array(text))
        .when((F.size(lines) > 0) & F.forall(lines, json_text.is_json_object), lines)
        .otherwise(_raise_malformed_json())
    )
    parsed = F.transform(
        json_docs, lambda doc, index: _parse_document(doc, name, index, document_type)
    )
    return files_df.select(F.inline(parsed))


def _parse_document(
    text: Column, name: Column, index: Column, document_type: StructType | StringType
) -> Column:
    file_name = F.when(index == 0, name).otherwise(
        F.format_string("%s#%010d", name, index)
    )
    if isinstance(document_type, StructType):
        document = json_text.parse_object(text, document_type)
    else:
        document = json_text.to_single_line(text)
    return F.struct(file_name.alias("file_name"), document.alias("document"))


def _read_bundles(
    reader: Reader,
    folder: str,
    document_type: StructType | StringType,
    lineage: Sequence[StructField],
    wanted: Column,
) -> DataFrame:
    """Read bundles, recovering documents that don't match the schema.

    Spark marks both schema mismatches and malformed JSON as corrupt. Only the latter is an error.
    """
    document_field = StructField("document", document_type)
    file_name = F.col("file_name")
    corrupt_record = F.col(json_text.CORRUPT_RECORD)
    schema = StructType(
        [StructField("file_name", StringType()), *lineage, document_field]
    )
    schema.add(json_text.CORRUPT_RECORD, StringType())
    json_reader = reader.schema(schema).options(
        **json_text.STRICT_JSON_OPTIONS, recursiveFileLookup=True
    )
    is_valid = file_name.isNotNull() & (
        corrupt_record.isNull() | json_text.is_json_object(corrupt_record)
    )
    recovered = json_text.parse_by_level(corrupt_record, StructType([document_field]))[
        "document"
    ]
    return (
        json_reader.json(folder)
        .filter(wanted)
        .filter(F.when(is_valid, True).otherwise(_raise_malformed_json()))
        .withColumn(
            "document",
            F.when(corrupt_record.isNull(), F.col("document")).otherwise(recovered),
        )
        .drop(json_text.CORRUPT_RECORD)
    )


def _single_file_pattern(dataset: Dataset) -> str:
    return f"{dataset.raw_name}_*.json"


def _with_layout_options(reader: Reader, dataset: Dataset) -> Reader:
    patterns = f"{{{_single_file_pattern(dataset)},{_BUNDLE_PATTERN}}}"
    return reader.options(pathGlobFilter=patterns, recursiveFileLookup=True)


def _is_single_file() -> Column:
    return F.col("_metadata.file_name").endswith(".json")


def _is_bundle(dataset: Dataset) -> Column:
    return F.col("_metadata.file_path").rlike(
        f"/{dataset.raw_name}/([^/]+=[^/]*/)*part-[^/]*$"
    )


def _raise_malformed_json(path_col: str = "_metadata.file_path") -> Column:
    return F.raise_error(F.concat(F.lit("Malformed JSON in "), path_col))
