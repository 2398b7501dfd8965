"""Quality classifier: an additive model over language-independent, document-level features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from skyledger.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    distinct,
    from_list_array,
    find_runs,
)
from skyledger.llm.columns import map_texts
from skyledger.llm.labelled import labelled_sample
from skyledger.llm.words import WHITE_SPACE, TokenizedTexts, ngram_hashes

MAX_TRAINING_ROWS = 20_000

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITE_SPACE,
    "prose_mark_share": _PROSE_PUNCTUATION.encode(),
    "exclamation_share": b"!?",
    "symbol_share": "".join(
        set(string.punctuation) - set(f"{_PROSE_PUNCTUATION}!?")
    ).encode(),
    "control_share": bytes(set(range(32)) - set(WHITE_SPACE)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_mean_word_bytes",
    "log_words_per_line",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "finished_line_share",
)

_BYTE_CLASS_MATRIX = np.float64(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 5
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"。')


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents labelled by ``(doc_id, label)``; 1 is high quality.

    Features are computed on the executors, and the texts are not collected. See
    :func:`labelled_sample` for null and duplicate handling. If either class is missing, the model
    predicts the smoothed positive rate for every text, which is 0.5 for an empty training set.
    """

    def extract_features(texts: list[bytes]) -> pa.Array:
        return to_list_array(text_features(texts).ravel(), [len(FEATURES)] * len(texts))

    sample = labelled_sample(documents, labels, max_rows)
    features = map_texts("text", extract_features, "array<double>").alias("features")
    examples = sample.rows.select(features, "label").toArrow()
    feature_matrix = from_list_array(examples["features"])[0].reshape(-1, len(FEATURES))
    targets = examples["label"].to_numpy()
    order = np.lexsort((targets, *feature_matrix.T))
    return fit_additive_model(
        feature_matrix[order], targets[order], sample.weights[targets[order]], boosting
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, column: str = "quality"
) -> DataFrame:
    """Add the probability that each document is high quality. No shuffle.

    The score depends only on the text. A null text is treated as empty, so its features are all 0.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return documents.withColumn(column, map_texts("text", score_batch, "double"))


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per text."""
    words = TokenizedTexts(texts, lower=True)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(offsets_from_sizes(values)[words.bounds]) / n_words

    def duplicate_ngram_ratio(size: int) -> np.ndarray:
        ngrams = ngram_hashes(hashes, size)
        counts = np.maximum(words.counts - size + 1, 0)
        distinct_counts = [
            len(distinct(ngrams[start : start + n]))
            for start, n in zip(words.bounds, counts)
        ]
        return (counts - distinct_counts) / np.maximum(counts, 1)

    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    frequencies = [
        find_runs(np.sort(doc_hashes))[1]
        for doc_hashes in np.split(hashes, words.bounds[1:-1])
    ]
    n_lines, n_duplicate_lines, n_sentence_end_lines = np.array(
        [_line_counts(text) for text in texts]
    ).T
    n_lines = np.maximum(n_lines, 1)
    return np.column_stack(
        (
            byte_counts
            @ _BYTE_CLASS_MATRIX
            / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
            np.log1p(words.counts),
            np.log1p(mean_over_words(lengths)),
            np.log1p(words.counts / n_lines),
            mean_over_words(lengths <= _SHORT_WORD_BYTES),
            mean_over_words(lengths > _LONG_WORD_BYTES),
            mean_over_words((hashes == np.roll(hashes, -1)) & (words.remaining() > 1)),
            [len(term_counts) for term_counts in frequencies] / n_words,
            [term_counts.max(initial=0) for term_counts in frequencies] / n_words,
            duplicate_ngram_ratio(2),
            duplicate_ngram_ratio(_PHRASE_WORDS),
            n_duplicate_lines / n_lines,
            n_sentence_end_lines / n_lines,
        )
    )


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines, duplicate lines and lines that end with terminal punctuation."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_sentence_end_lines = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_sentence_end_lines
