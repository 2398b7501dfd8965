"""Test that the classifiers learn known patterns without label leakage. The insults are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import quality, queries, toxicity
from skyledger.llm.additive_model import BoostingParams, fit_additive_model
from skyledger.llm.labelled import labelled_sample
from skyledger.session import create_small_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    assert_passed_through,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [
    (quality.train_quality_model, quality.score_quality),
    (toxicity.train_toxicity_model, toxicity.score_toxicity),
]


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], np.ones(3000), BoostingParams(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.tables[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_additive_model_fits_non_monotonic_relationship():
    features = np.random.default_rng(1).random((2000, 2))
    labels = (abs(features[:, 0] - 0.5) < 0.2).astype(int)
    model = fit_additive_model(features, labels, np.ones(2000))
    scores = model.probabilities(np.array([[0.1, 0.5], [0.5, 0.5], [0.9, 0.5]]))
    assert scores.round(1).tolist() == [0, 1, 0]


def test_text_features_are_independent_of_other_texts_in_batch():
    texts = [b"go go go stop!", b"stop! stop!", b"", b"A b.\n\nA b.\n12 | x"]
    batch_features = quality.text_features(texts)
    assert np.array_equal(
        batch_features, np.vstack([quality.text_features([text]) for text in texts])
    )
    first, _, empty, last = (
        dict(zip(quality.FEATURES, row, strict=True)) for row in batch_features
    )
    assert (first["stutter_share"], first["top_word_share"]) == (0.5, 0.75)
    assert first["repeated_pair_share"] == 1 / 3
    assert (last["repeated_line_share"], last["finished_line_share"]) == (1 / 3, 2 / 3)
    assert not any(empty.values())


def test_subword_model_detects_unseen_misspellings():
    insults = ["blockheaded", "nincompoop"]
    labels = np.arange(300) % 3 // 2
    texts = [
        f"{random_text(n, 40)} {insults[n % 2] * label}".encode()
        for n, label in enumerate(labels)
    ]
    model = toxicity.fit_subword_model(texts, labels, np.ones(300))
    suffixes = ["BLOCKHEADEDD!", "nincompooop", "xnincompoop", "", "block"]
    scores = model.probabilities(
        [f"{random_text('new', 40)} {suffix}".encode() for suffix in suffixes]
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]


def test_subword_model_learns_stem_from_variants_in_three_texts():
    texts = [random_text(n, 100) for n in range(200)] + [
        f"{random_text(-n, 100)} dunce" for n in range(1, 31)
    ]
    texts += [
        f"{random_text(infix, 100)} oaf{infix}a oaf{infix}b oaf{infix}c oaf{infix}d"
        for infix in "xyz"
    ]
    labels = (np.arange(len(texts)) >= 200).astype(int)
    model = toxicity.fit_subword_model(
        list(map(str.encode, texts)), labels, np.ones(len(texts))
    )
    unseen_texts = [
        f"{random_text('new', 100)} {suffix}".encode()
        for suffix in ("oafish oafs oafen oafly", "")
    ]
    assert (model.probabilities(unseen_texts) >= 0.5).tolist() == [True, False]


def test_labelled_sample_is_bounded_balanced_and_untruncated(spark):
    rows = [(n, f"{n:04} {'x' * 95}") for n in range(200)] + [
        (200, "y" * 5000),
        (None, "z"),
    ]
    labels = [(n, int(n < 5)) for n in range(201)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    input_dfs = documents(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    sample = labelled_sample(*input_dfs, max_rows=40, max_bytes=2000)
    sampled_rows = to_tuples(sample.rows)
    assert sorted(label for _, label in sampled_rows) == [0] * 10 + [1] * 5
    assert {len(text) for text, _ in sampled_rows} == {
        100
    } and sample.weights.tolist() == [19.6, 1]
    repartitioned_sample = labelled_sample(
        *(df.repartition(3) for df in input_dfs), 40, 2000
    )
    assert sorted(to_tuples(repartitioned_sample.rows)) == sorted(sampled_rows)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_edge_case_rows_and_defaults_to_half_without_labels(spark, train, score):
    input_df = with_conflicting_columns(documents(spark, edge_case_rows()), "score")
    label_rows = [(1, 0), (2, 0), (4, 1), (5, 1), (5, 0), (None, 1), (3, None)]
    labels_df = create_small_df(spark, label_rows, LABELS_SCHEMA)
    model = train(input_df, labels_df)
    result = score(input_df, model, "score").collect()
    assert_passed_through(result, edge_case_rows())
    assert all(0 < row.score < 1 for row in result)
    assert len({row.score for row in result if not row.text}) == 1

    assert score(documents(spark, []), model).collect() == []
    untrained_model = train(documents(spark, []), labels_df.limit(0))
    assert {
        row.score for row in score(input_df, untrained_model, "score").collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("query", "split"),
    [
        (queries.quality_scores, queries.QUALITY_SPLIT),
        (queries.toxicity_scores, queries.TOXICITY_SPLIT),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, split
):
    snapshot_dir = data_dir / "sf0.1"
    labels_df = queries.read_table(spark, str(snapshot_dir), "labels")
    scores = query(spark, str(snapshot_dir)).toArrow()
    scored_pdf = scores.to_pandas().merge(labels_df.toPandas())
    folds = scored_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % split.folds
    )
    assert (scored_pdf.held_out == (folds == split.held_out_fold)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    recalls = (
        (held_out_pdf.predicted == held_out_pdf[split.label])
        .groupby(held_out_pdf[split.label])
        .mean()
    )
    assert len(recalls) == 2 and recalls.min() > 0.9

    (tmp_path / "documents.parquet").symlink_to(snapshot_dir / "documents.parquet")
    flipped_label = F.when(split.is_held_out(), 1 - F.col(split.label)).otherwise(
        F.col(split.label)
    )
    labels_df.withColumn(split.label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(query(spark, str(tmp_path)), scores)
