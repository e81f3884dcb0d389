"""Tests for classifier training, scoring and generalization to unseen documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchloom.llm import classifier, queries
from matchloom.llm.arrays import HASH_BASES
from matchloom.llm.classifier import Model, ClassifierConfig, classify, train
from matchloom.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows

SMALL_MODEL_SETTINGS = {
    "buckets": 1 << 14,
    "shard_examples": 50,
    "passes": 2,
    "steps_per_pass": 600,
}
LABEL_SCHEMA = "doc_id long, style int"


def make_styled_text(doc_id):
    suffix = ("ungen", "ación", "")[doc_id % 3]
    return " ".join(
        word + suffix for word in make_random_text(30, doc_id, vocabulary=10**7).split()
    )


def reference_embedding_rows(text, settings):
    """Compute the embedding index of each word, character n-gram and word bigram without vectorization."""

    def polynomial_hash(token):
        return sum(ord(char) * HASH_BASES[0] ** i for i, char in enumerate(token))

    hashes, prev_hash = [], 0
    for word in (f"<{word}>" for word in split_words(text)):
        ngrams = [
            word[i : i + size]
            for size in settings.character_ngrams
            for i in range(len(word) - size + 1)
        ]
        hashes, prev_hash = [
            *hashes,
            *map(polynomial_hash, [word, *ngrams]),
            polynomial_hash(word) - prev_hash,
        ], polynomial_hash(word)
    return [
        (value * HASH_BASES[1] % 2**64 >> 32) * settings.buckets >> 32
        for value in hashes
    ]


def reference_forward_pass(model, text):
    (embeddings, output_weights, bias), indices = (
        model.layers(),
        reference_embedding_rows(text, model.settings),
    )
    exp_logits = np.exp(
        output_weights
        @ (embeddings[indices].astype(float).sum(axis=0) / max(len(indices), 1))
        + bias
    )
    return exp_logits / exp_logits.sum()


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((n, make_styled_text(n)) for n in range(100, 220)),
            (100, make_styled_text(100)),
            (None, "x"),
            (99, None),
        ],
    )
    labels = [
        *((n, n % 3) for n in range(99, 220)),
        (101, 2),
        (102, 1),
        (103, None),
        (None, 0),
        (98, 7),
        (5000, 0),
    ]
    return train(
        docs_df,
        create_small_df(spark, labels, LABEL_SCHEMA),
        "style",
        ClassifierConfig(classes=3, max_examples=100, **SMALL_MODEL_SETTINGS),
    )


def test_subword_features_generalize_to_unseen_words(spark, model):
    scored_rows = collect_sorted_rows(
        classify(
            make_documents_df(spark, [(n, make_styled_text(n)) for n in range(60)]),
            model,
        ),
        "doc_id",
        "probabilities",
    )
    assert [int(np.argmax(probs)) for _, probs in scored_rows] == [
        n % 3 for n in range(60)
    ]


def test_scores_match_reference_forward_pass(spark, model):
    scored_rows = collect_sorted_rows(
        classify(
            make_documents_df(spark, make_edge_case_documents(long_words=300)), model
        ),
        "text",
        "probabilities",
    )
    assert all(
        np.allclose(probs, reference_forward_pass(model, text), atol=1e-5)
        for text, probs in scored_rows
    )


def test_single_training_step_matches_numerical_gradient(spark):
    text = "la la naïve x"
    settings = ClassifierConfig(buckets=32, dimensions=4, passes=1, steps_per_pass=1)
    initial_params = Model.untrained(settings).parameters.astype(float)

    def loss(params):
        return -np.log(reference_forward_pass(Model(settings, params), text)[1])

    gradient = np.array(
        [
            (loss(initial_params + delta) - loss(initial_params - delta)) / 2e-6
            for delta in 1e-6 * np.eye(len(initial_params))
        ]
    )
    bucket_counts = np.bincount(reference_embedding_rows(text, settings))
    learning_rates = np.full(
        len(initial_params), settings.learning_rate / settings.dimensions
    )
    learning_rates[: settings.buckets * settings.dimensions] = (
        settings.learning_rate
        * bucket_counts.sum() ** 2
        / (bucket_counts @ bucket_counts)
    )
    trained_model = train(
        make_documents_df(spark, [(1, text)]),
        create_small_df(spark, [(1, 1)], LABEL_SCHEMA),
        "style",
        settings,
    )
    assert np.allclose(
        trained_model.parameters, initial_params - learning_rates * gradient, atol=1e-5
    )


def test_training_does_not_truncate_long_documents(spark):
    rows = [
        (
            label,
            f"{make_random_text(150_000, 1, 50)} "
            + f"{make_styled_text(label)} " * 2000,
        )
        for label in (0, 1)
    ]
    trained_model = train(
        make_documents_df(spark, rows),
        create_small_df(spark, [(0, 0), (1, 1)], LABEL_SCHEMA),
        "style",
        ClassifierConfig(**SMALL_MODEL_SETTINGS),
    )
    assert [
        np.argmax(reference_forward_pass(trained_model, make_styled_text(label)))
        for label in (0, 1)
    ] == [0, 1]


def test_shard_count_scales_with_text_size(spark, monkeypatch):
    shard_counts = []
    monkeypatch.setattr(
        classifier,
        "_train_pass",
        lambda chunks, _, num_shards, *args: shard_counts.append(num_shards) or chunks,
    )
    docs_df = make_documents_df(spark, [(n, "é" * 500) for n in range(10)])
    labels = [(n, n % 2) for n in range(10)]
    train(
        docs_df,
        create_small_df(spark, labels, LABEL_SCHEMA),
        "style",
        ClassifierConfig(shard_bytes=3000, passes=1),
    )
    assert shard_counts == [4]


def test_scoring_does_not_truncate_long_documents(spark, model):
    text = " ".join([make_styled_text(0)] * 300 + [make_styled_text(1)] * 3000)
    assert (
        np.argmax(
            classify(make_documents_df(spark, [(1, text)]), model).first().probabilities
        )
        == 1
    )


def test_edge_case_scores_are_independent_of_partitioning_and_row_order(spark, model):
    rows = make_edge_case_documents()
    single_partition_rows = collect_sorted_rows(
        classify(make_documents_df(spark, rows).coalesce(1), model),
        "doc_id",
        "text",
        "probabilities",
    )
    multi_partition_rows = collect_sorted_rows(
        classify(make_documents_df(spark, rows[::-1]), model),
        "doc_id",
        "text",
        "probabilities",
    )
    assert len(single_partition_rows) == len(rows)
    assert np.allclose(
        [row[2] for row in single_partition_rows],
        [row[2] for row in multi_partition_rows],
    )
    assert np.allclose([sum(row[2]) for row in single_partition_rows], 1)
    assert (
        len(
            {
                tuple(probs)
                for _, text, probs in single_partition_rows
                if not split_words(text)
            }
        )
        == 1
    )


def test_train_and_classify_handle_empty_input(spark):
    untrained_model = train(
        make_documents_df(spark, []),
        create_small_df(spark, [], LABEL_SCHEMA),
        "style",
        ClassifierConfig(**SMALL_MODEL_SETTINGS),
    )
    assert classify(
        make_documents_df(spark, [(1, "text")]), untrained_model
    ).first().probabilities == [0.5, 0.5]
    assert classify(make_documents_df(spark, []), untrained_model).collect() == []


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample_feeds, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    corrupted_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "quality": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_feeds}/documents.parquet"),
        tmp_path / "documents.parquet",
    )

    scored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id,) for row in scored_rows) == sorted(
        read_sample_rows("documents", "doc_id")
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
