"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import round_trip
from skyledger.llm.columns import utf8
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.jaccard_join import JaccardJoin
from skyledger.llm.line_dedup import remove_common_blocks
from skyledger.llm.quality import score_quality
from skyledger.llm.queries import fit_quality, read_table, read_test_items
from skyledger.scratch import written
from skyledger.session import ensure_min_partitions

MIN_QUALITY = 0.5

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Decorate a stage to set a small Arrow batch size, unless the session already sets one.

    Python workers are reused across stages and retain the memory allocated for their largest batch.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_QUALITY`` with a classifier fitted on ``labels``.

    The score depends only on the text. Null text is treated as empty.
    """
    scored = score_quality(_pack_rows(docs), fit_quality(spark, sf_dir))
    return scored.filter(F.col("quality") >= MIN_QUALITY).select("row.*")


@_with_small_arrow_batches
def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and recompute ``n_chars``.

    Documents with every line removed are dropped. Null and blank texts pass through unchanged, and
    rows with the same id and text get the same result.
    """
    deduplicated = remove_common_blocks(_pack_rows(docs))
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Use inline because a filter could be pushed down, evaluating the line removal twice.
    rows = F.when(~is_modified, F.array("row")).when(
        F.col("text").rlike(r"\S"), F.array(row)
    )
    return deduplicated.select(F.inline(rows))


@_with_small_arrow_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows are also deduplicated. Texts without words never match and are kept.
    """
    return JaccardJoin(docs).deduplicated()


@_with_small_arrow_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    checked = find_leaks(_pack_rows(docs), read_test_items(spark, sf_dir))
    return checked.filter(F.size("leaks") == 0).select("row.*")


@_with_small_arrow_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``(doc_id, token_ids, n_tokens, round_trips)``.

    ``round_trips`` is true if the ids decode to the exact original bytes. Null text has no tokens.
    """
    return round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == utf8("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, ensure_min_partitions(docs), sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the full row into a struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
