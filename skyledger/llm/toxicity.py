"""Toxicity classifier: averaged subword embeddings with a linear softmax (Joulin et al., 2017).

A word vector is the sum of its character n-gram embeddings, so a misspelling unseen in training
still shares most of its n-grams with the correct word. A text vector is the mean of its word
vectors. The embeddings and the output layer are trained jointly.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    offsets_from_sizes,
    segment_ids_from_sizes,
    chunk_slices,
    concat_ranges,
)
from skyledger.llm.columns import CHUNK_BYTES, map_texts, utf8
from skyledger.llm.labelled import labelled_sample
from skyledger.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, mix64, ngram_hashes

MAX_TRAINING_ROWS = 12_000
MAX_TRAINING_BYTES = 32 * 2**20

_HASH_BUCKET_BITS = 22
_NGRAM_SIZES = (3, 4, 5, 6)
# Smoothing term added to every text's word count, to limit the influence of any single word.
_NEUTRAL_WORDS = 20
_OCCURRENCES_PER_TEXT = 8
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    Discriminative words are a small part of a text, and the rest would dilute their signal. So only
    the top ``subwords`` features by association with a label get an embedding; the others count as
    zero. They must be at least ``min_ratio`` times as frequent under that label, with a z-score of
    at least ``min_z_score``. The stronger the association, the less the L2 ``penalty`` shrinks the
    subword's embedding.
    """

    subwords: int = 4_000
    min_ratio: float = 8.0
    min_z_score: float = 4.5
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    penalty: float = 1.0


class SubwordModel(NamedTuple):
    """An embedding for each hash bucket in ``subwords``, and an output column for each label."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        features = _BagOfSubwords(texts).shares(self.subwords)
        return _softmax(features.times(self.embeddings) @ self.output + self.bias)[:, 1]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on whole documents that have a ``(doc_id, label)`` row in ``labels``, where 1 is toxic.

    At most ``max_rows`` texts totalling ``max_bytes`` are collected. See :func:`labelled_sample`
    for null and duplicate handling. If either class has no examples, the model predicts the
    smoothed fraction of toxic examples for every text, which is 0.5 for an empty training set.
    """
    sample = labelled_sample(documents, labels, max_rows, max_bytes)
    examples = (
        sample.rows.select(utf8("text").alias("text"), "label")
        .toArrow()
        .sort_by("text")
    )
    targets = examples["label"].to_numpy()
    texts = examples["text"].to_pylist()
    return fit_subword_model(texts, targets, sample.weights[targets], training)


def score_toxicity(
    documents: DataFrame, model: SubwordModel, column: str = "toxicity"
) -> DataFrame:
    """Add a column with the probability that each whole text is toxic, without a shuffle.

    The score depends only on the text. Null and empty texts map to the zero vector, so their score
    is determined by the bias.
    """

    def score(texts: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return documents.withColumn(column, map_texts("text", score, "double"))


def fit_subword_model(
    texts: list[bytes],
    labels: np.ndarray,
    weights: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Minimise the weighted log loss jointly over embeddings, output layer and bias, using Adam."""
    rng = np.random.default_rng(0)
    output = rng.normal(0, training.dimensions**-0.5, (training.dimensions, 2))
    bias = np.log(np.bincount(labels, weights, 2) + 1.0)
    if len(set(labels)) < 2:
        return SubwordModel(
            np.zeros(0, np.int32), np.zeros((0, training.dimensions)), output, bias
        )

    chunks = chunk_slices([len(text) + 1 for text in texts], CHUNK_BYTES)
    subwords, z_scores = _select_discriminative_subwords(
        texts, labels, chunks, training
    )
    features = _Shares.stacked(
        [_BagOfSubwords(texts[chunk]).shares(subwords) for chunk in chunks]
    )
    # Scale the embeddings so that one discriminative word in a hundred can shift the score.
    scales = 100 * z_scores[:, None] / z_scores.max(initial=1)
    vectors = rng.normal(0, 0.01, (len(subwords), training.dimensions))

    parameters = (vectors, output, bias)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, training.steps + 1):
        # Averaging commutes with the output layer, so project first and average only two columns.
        probabilities = _softmax(features.times(scales * vectors @ output) + bias)
        errors = weights[:, None] * (probabilities - np.eye(2)[labels])
        subword_gradients = scales * features.transposed().times(errors)
        gradients = (
            subword_gradients @ output.T + training.penalty * vectors,
            vectors.T @ subword_gradients + training.penalty * output,
            errors.sum(axis=0),
        )
        learning_rate = training.learning_rate * (1 - step / (training.steps + 1))
        learning_rate *= np.sqrt(1 - _VARIANCE_DECAY**step) / (
            1 - _MOMENTUM_DECAY**step
        )
        for parameter, gradient, (momentum, variance) in zip(
            parameters, gradients, moments
        ):
            momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
            parameter -= learning_rate * momentum / (np.sqrt(variance) + 1e-8)
    return SubwordModel(subwords, scales * vectors, output, bias)


class _Shares(NamedTuple):
    """A sparse COO matrix holding the weight of each subword in each text's mean vector."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, blocks: list["_Shares"]) -> "_Shares":
        offsets = offsets_from_sizes([block.shape[0] for block in blocks])
        shifted = [
            (block.rows + offset, block.columns, block.values)
            for block, offset in zip(blocks, offsets)
        ]
        return cls(
            (offsets[-1], blocks[0].shape[1]), *map(np.concatenate, zip(*shifted))
        )

    def transposed(self) -> "_Shares":
        return _Shares(self.shape[::-1], self.columns, self.rows, self.values)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = (self.values * column[self.columns] for column in matrix.T)
        return np.column_stack(
            [np.bincount(self.rows, product, self.shape[0]) for product in products]
        )


class _BagOfSubwords:
    """A batch of texts as bags of words, and their distinct words as bags of hashed subwords."""

    def __init__(self, texts: list[bytes]):
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        words = TokenizedTexts(lowercased, NOT_ALPHANUMERIC)
        hashes, first_idx, word_ids = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        self.n_words = words.counts
        self.n_distinct = len(hashes)
        pair_keys, self.frequencies = np.unique(
            words.owners() << 32 | word_ids, return_counts=True
        )
        self.text, self.word = np.divmod(pair_keys, 2**32)

        spans = zip(words.starts[first_idx].tolist(), words.ends[first_idx].tolist())
        delimited = b"".join([b"<%b>" % words.data[start:end] for start, end in spans])
        characters = np.frombuffer(delimited.decode().encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(characters == ord(">")) + 1
        char_to_word = segment_ids_from_sizes(np.diff(ends, prepend=0))
        remaining = ends[char_to_word] - np.arange(len(characters))
        characters = mix64(characters.astype(np.uint64))
        subwords = [hashes]
        subword_to_word = [np.arange(len(hashes))]
        for size in _NGRAM_SIZES:
            ngram_starts = np.flatnonzero(remaining >= size)
            subwords.append(ngram_hashes(characters, size)[ngram_starts])
            subword_to_word.append(char_to_word[ngram_starts])
        self.subwords = (np.concatenate(subwords) >> (64 - _HASH_BUCKET_BITS)).astype(
            np.int32
        )
        self.subword_owners = np.concatenate(subword_to_word)

    def uses(self, subword_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the selected entries of ``subwords`` to the (text, word) pairs that contain them.

        Returns the index into ``word`` and the subword's hash bucket for each match.
        """
        subword_idx = subword_idx[
            np.argsort(self.subword_owners[subword_idx], kind="stable")
        ]
        sizes = np.bincount(self.subword_owners[subword_idx], minlength=self.n_distinct)
        positions = subword_idx[
            concat_ranges(offsets_from_sizes(sizes)[self.word], sizes[self.word])
        ]
        return segment_ids_from_sizes(sizes[self.word]), self.subwords[positions]

    def shares(self, vocabulary: np.ndarray) -> _Shares:
        pair_idx, subword = self.uses(
            np.flatnonzero(np.isin(self.subwords, vocabulary, kind="table"))
        )
        text_idx = self.text[pair_idx]
        values = self.frequencies[pair_idx] / (self.n_words[text_idx] + _NEUTRAL_WORDS)
        shape = (len(self.n_words), len(vocabulary))
        return _Shares(shape, text_idx, np.searchsorted(vocabulary, subword), values)


def _select_discriminative_subwords(
    texts: list[bytes],
    labels: np.ndarray,
    chunks: list[slice],
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Select subwords by a likelihood-ratio test on the label; return them sorted, with z-scores.

    A subword is counted once per distinct word that contains it in a text. This favours a stem
    that a few texts use in many forms over a single word that one text repeats.
    """
    observed = np.zeros((2, 2**_HASH_BUCKET_BITS), np.int32)
    doc_frequencies = np.zeros(2**_HASH_BUCKET_BITS, np.int32)
    word_totals = np.ones((2, 1))
    for chunk in chunks:
        bags = _BagOfSubwords(texts[chunk])
        pair_idx, subword = bags.uses(np.arange(len(bags.subwords)))
        keys, counts = np.unique(
            bags.text[pair_idx] << _HASH_BUCKET_BITS | subword, return_counts=True
        )
        text_idx, subword = np.divmod(keys, 2**_HASH_BUCKET_BITS)
        counts = np.minimum(counts, _OCCURRENCES_PER_TEXT).astype(np.int32)
        np.add.at(
            observed.ravel(),
            labels[chunk][text_idx] << _HASH_BUCKET_BITS | subword,
            counts,
        )
        np.add.at(doc_frequencies, subword, np.int32(1))
        word_totals[:, 0] += np.bincount(labels[chunk][bags.text], minlength=2)

    candidates = np.flatnonzero(doc_frequencies > 1)
    rates = observed[:, candidates] / word_totals
    candidates = candidates[rates.max(axis=0) >= training.min_ratio * rates.min(axis=0)]
    observed = observed[:, candidates]
    expected = observed.sum(axis=0) * word_totals / word_totals.sum()
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    z_scores = np.sqrt(2 * np.maximum(log_likelihood_ratio, 0))
    # A small sample cannot reach significance, so relax the threshold to keep the best subwords.
    threshold = min(training.min_z_score, 0.6 * z_scores.max(initial=0))
    selected = np.argsort(-z_scores, kind="stable")[: training.subwords]
    selected = np.sort(selected[z_scores[selected] >= threshold])
    return candidates[selected].astype(np.int32), z_scores[selected]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
