"""Named queries: each applies one corpus operator to full tables and returns a summary per row.

``folder`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Queries that can be expressed in DuckDB have an equivalent in ``sql/<name>.sql``.
"""

from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    quality,
    substring_dedup,
    top_k,
    toxicity,
    warc,
)
from skyledger.llm.additive_model import AdditiveModel
from skyledger.llm.jaccard_join import JaccardJoin
from skyledger.scratch import new_scratch_path
from skyledger.session import ensure_min_partitions


class Split(NamedTuple):
    """A train/test split: the target column in ``labels`` and the fold held out from training."""

    label: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        labels = read_table(spark, folder, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def predictions(self, scored: DataFrame) -> DataFrame:
        predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


TOXICITY_SPLIT = Split("toxic", folds=5, held_out_fold=0)
QUALITY_SPLIT = Split("quality", folds=3, held_out_fold=1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def read_test_items(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.split_last_sentence(read_table(spark, folder, "benchmark"))


def fit_quality(spark: SparkSession, folder: str) -> AdditiveModel:
    labels = QUALITY_SPLIT.training_labels(spark, folder)
    return quality.train_quality_model(read_documents(spark, folder), labels)


def duckdb_sql(name: str) -> str:
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, base notice positions and restriction score."""
    scanned = licenses.scan_licenses(read_documents(spark, folder))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*licenses.BASE_NOTICES)
    )
    base_labels = F.array_sort(F.array_distinct(F.flatten("base.labels")))
    return scanned.withColumn("base", base_mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(read_documents(spark, folder))
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and remaining text digest."""
    deduplicated = substring_dedup.remove_repeats(read_documents(spark, folder))
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise the archives and read the records back."""
    scratch_path = new_scratch_path(spark)
    raw_path = f"{scratch_path}/streams"
    normalized_path = f"{scratch_path}/members"
    warc.write_archives(read_table(spark, folder, "pages"), raw_path)
    failure = (
        warc.normalise_archives(spark, raw_path, normalized_path)
        .filter("error IS NOT NULL")
        .first()
    )
    if failure:
        raise OSError(f"{failure.source} is damaged: {failure.error}")
    return warc.read_records(
        warc.read_index(spark, normalized_path), normalized_path
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return JaccardJoin(read_documents(spark, folder)).components()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, leaked item ids and overlap scores."""
    items = read_test_items(spark, folder)
    return decontamination.find_leaks(read_documents(spark, folder), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("leaks.item_id").cast("array<string>")).alias(
            "item_ids"
        ),
        *(
            F.zeroifnull(F.array_max(f"leaks.{metric}")).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four fifths of the labels and predict each document's probability of being toxic."""
    documents = read_documents(spark, folder)
    model = toxicity.train_toxicity_model(
        documents, TOXICITY_SPLIT.training_labels(spark, folder)
    )
    return TOXICITY_SPLIT.predictions(
        toxicity.score_toxicity(documents, model, "score")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and return each document's removal counts and remaining text digest."""
    text = F.coalesce("text", F.lit(""))
    documents = read_documents(spark, folder).withColumn(
        "n_bytes", F.octet_length(text)
    )
    return line_dedup.remove_common_blocks(documents).select(
        "doc_id",
        F.size("common_blocks").cast("long").alias("n_blocks"),
        "n_removed_lines",
        (F.col("n_bytes") - F.octet_length(text)).cast("long").alias("n_removed_bytes"),
        F.sha2(text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the labels and predict each document's probability of high quality."""
    model = fit_quality(spark, folder)
    scored = quality.score_quality(read_documents(spark, folder), model, "score")
    return QUALITY_SPLIT.predictions(scored)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k.top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
