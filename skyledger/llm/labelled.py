"""Size-bounded sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import utf8
from skyledger.scratch import materialize
from skyledger.session import create_small_df


class Sample(NamedTuple):
    """Distinct ``(text, label)`` rows and per-label weights (inverse sampling rates)."""

    rows: DataFrame
    weights: np.ndarray


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> Sample:
    """Draw a stratified sample of full texts using the ``(doc_id, label)`` rows in ``labels``.

    Each label gets half of ``max_rows`` and ``max_bytes``. Texts are selected in hash order, so the
    sample is independent of ids and partitioning. A text that exceeds the remaining byte budget is
    skipped. Duplicates count once, with their majority label. Null ids and labels other than 0 and
    1 are ignored.
    """
    texts = documents.select("doc_id", utf8("text").alias("text"))
    texts = texts.withColumn("lot", F.xxhash64("text"))
    mean_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    candidates = materialize(
        texts.select("doc_id", "lot", F.length("text").alias("bytes"))
        .join(materialize(mean_labels), "doc_id")
        .groupBy("lot", "bytes")
        .agg(F.round(F.avg("label")).cast("int").alias("label"))
    )
    label_counts = dict(candidates.groupBy("label").count().collect())
    selected, weights = [], np.ones(2)
    for label, count in label_counts.items():
        stratum_df = (
            candidates.filter(F.col("label") == label)
            .orderBy("lot")
            .limit(max_rows // 2)
        )
        remaining_bytes = np.inf if max_bytes is None else max_bytes // 2
        n_selected = 0
        for text_hash, size, _ in stratum_df.collect():
            if size <= remaining_bytes:
                selected.append((text_hash, label))
                remaining_bytes = remaining_bytes - size
                n_selected = n_selected + 1
        weights[label] = count / max(n_selected, 1)

    selected_df = create_small_df(
        documents.sparkSession, selected, "lot long, label int"
    )
    rows = texts.join(F.broadcast(selected_df), "lot").select(
        F.col("text").cast("string"), "label"
    )
    return Sample(rows.distinct(), weights)
