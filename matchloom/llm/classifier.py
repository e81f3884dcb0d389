"""A text classifier on averaged subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed to buckets, each of which is a row of an embedding table.
A document is represented by the mean of its feature embeddings, and a softmax layer maps that to class
probabilities. Training runs stochastic gradient descent on parallel shards, with parameter averaging after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matchloom.llm.arrays import (
    HASH_BASES,
    PolynomialHashes,
    to_list_array,
    concatenated_ranges,
    flatten,
    number_words,
    lengths_to_offsets,
    slices,
)
from matchloom.llm.documents import get_consistent_labels, text_or_empty
from matchloom.llm.steps import bounded_sample, checkpoint_and_release_shuffle
from matchloom.operators.joins import lookup_join
from matchloom.session import create_small_df

_SLICE_BYTES = 1 << 20
# Between epochs, the parameters are stored in a DataFrame with one row per chunk.
_NUM_CHUNKS = 64
_PARAMETER_SCHEMA = "chunk long, values binary"


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters. Training uses at most `max_examples` labelled documents.

    Each shard holds about `shard_examples` documents, or fewer if their texts would exceed `shard_bytes`.
    """

    classes: int = 2
    buckets: int = 1 << 18
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (3, 4)
    max_examples: int = 16_000
    shard_examples: int = 4_000
    shard_bytes: int = 32 << 20
    passes: int = 3
    steps_per_pass: int = 6_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """A classifier with all parameters in one flat array, so that models can be averaged and serialized directly."""

    settings: ClassifierConfig
    parameters: np.ndarray

    @classmethod
    def untrained(cls, settings: ClassifierConfig) -> "Model":
        """Initialize a model that predicts uniform class probabilities."""
        num_parameters = (
            settings.buckets + settings.classes
        ) * settings.dimensions + settings.classes
        model = cls(settings, np.zeros(num_parameters, np.float32))
        output_weights = model.layers()[1]
        output_weights[:] = np.random.default_rng(settings.seed).normal(
            size=output_weights.shape
        )
        return model

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embedding table, the output weights and the bias."""
        num_classes = self.settings.classes
        vectors = self.parameters[:-num_classes].reshape(-1, self.settings.dimensions)
        return (
            vectors[:-num_classes],
            vectors[-num_classes:],
            self.parameters[-num_classes:],
        )


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.where(
        np.diff(offsets) > 0, np.add.reduceat(np.append(values, 0.0), offsets[:-1]), 0.0
    )


class _Features:
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: ClassifierConfig) -> None:
        def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
            return (
                (hashes * np.uint64(HASH_BASES[1]) >> 32) * np.uint64(settings.buckets)
                >> 32
            ).astype(np.int32)

        vocabulary, self._words, self._text_offsets = number_words(texts)
        padded_words = pc.binary_join_element_wise(
            "<", vocabulary.cast(pa.string()), ">", ""
        )
        lengths = pc.utf8_length(padded_words).to_numpy()
        char_offsets = lengths_to_offsets(lengths)
        hashes = PolynomialHashes(
            np.frombuffer(
                flatten(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            )
        )

        ngram_sizes = np.column_stack(
            [
                lengths,
                *(np.full_like(lengths, size) for size in settings.character_ngrams),
            ]
        )
        ngram_counts = np.maximum(lengths[:, None] - ngram_sizes + 1, 0)
        starts = concatenated_ranges(
            np.repeat(char_offsets[:-1], ngram_sizes.shape[1]), ngram_counts.ravel()
        )
        self._subwords = hash_to_bucket(
            hashes.between(
                starts, starts + np.repeat(ngram_sizes.ravel(), ngram_counts.ravel())
            )
        )
        self._word_offsets = lengths_to_offsets(ngram_counts.sum(axis=1))

        word_hashes = hashes.between(char_offsets[:-1], char_offsets[1:])[self._words]
        previous_hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes])
        previous_hashes[self._text_offsets] = 0
        # Subtracting hashes maps all repeated-word bigrams to one bucket, so repetition is detected in unseen words too.
        self._pairs = hash_to_bucket(word_hashes - previous_hashes[:-1])

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum `bucket_values` over the features of each text."""
        word_totals = _sums(bucket_values[self._subwords], self._word_offsets)
        return _sums(
            word_totals[self._words] + bucket_values[self._pairs], self._text_offsets
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        subword_counts = np.diff(self._word_offsets)
        for start, end in pairwise(self._text_offsets):
            word_ids = self._words[start:end]
            subwords = self._subwords[
                concatenated_ranges(
                    self._word_offsets[word_ids], subword_counts[word_ids]
                )
            ]
            buckets, counts = np.unique(
                np.concatenate([subwords, self._pairs[start:end]]), return_counts=True
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _extract_features(
    texts: pa.Array, settings: ClassifierConfig
) -> Iterator[_Features]:
    for batch in slices([pa.record_batch({"text": texts})], "text", _SLICE_BYTES):
        yield _Features(batch["text"], settings)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _run_sgd_epoch(model: Model, examples: pa.Table, epoch: int) -> np.ndarray:
    """Return the parameters after one SGD epoch on a shard. The learning rate decays linearly to zero over all epochs."""
    settings = model.settings
    examples = examples.sort_by("doc_id")
    bags = [
        bag
        for features in _extract_features(examples["text"].combine_chunks(), settings)
        for bag in features.bags()
    ]
    labels = examples["label"].to_numpy()
    trained_model = Model(settings, model.parameters.copy())
    embeddings, output_weights, bias = trained_model.layers()

    rng = np.random.default_rng([settings.seed, epoch])
    order = rng.permutation(
        np.resize(rng.permutation(len(bags)), max(settings.steps_per_pass, len(bags)))
    )
    for step, example_index in enumerate(order):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / len(order)) / settings.passes
        )
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(output_weights @ hidden + bias)
        error[labels[example_index]] -= 1
        if len(buckets):
            # Scale the update so that the mean embedding moves equally far for short and long texts.
            embeddings[buckets] = vectors - np.outer(
                weights, error @ output_weights * (learning_rate / (weights @ weights))
            )
        output_weights -= learning_rate / settings.dimensions * np.outer(error, hidden)
        bias -= learning_rate / settings.dimensions * error
    return trained_model.parameters


def _assemble_model(chunks: pa.Table, settings: ClassifierConfig) -> Model:
    """Build a model from its parameter chunks, or return an untrained model if there are none."""
    if not len(chunks):
        return Model.untrained(settings)
    return Model(
        settings,
        np.frombuffer(
            b"".join(chunks.sort_by("chunk")["values"].to_pylist()), np.float32
        ),
    )


def _train_pass(
    chunks: DataFrame,
    examples: DataFrame,
    num_shards: int,
    settings: ClassifierConfig,
    epoch: int,
) -> DataFrame:
    """Train each shard for one epoch and average the resulting parameters, without collecting them to the driver."""
    schema = pa.schema({"chunk": pa.int64(), "values": pa.binary()})

    def train_shard(shard: pa.Table, shard_chunks: pa.Table) -> pa.Table:
        updated_chunks = (
            np.array_split(
                _run_sgd_epoch(_assemble_model(shard_chunks, settings), shard, epoch),
                _NUM_CHUNKS,
            )
            if len(shard)
            else []
        )
        return pa.table(
            {
                "chunk": range(len(updated_chunks)),
                "values": [chunk.tobytes() for chunk in updated_chunks],
            },
            schema,
        )

    def average_chunk(replicas: pa.Table) -> pa.Table:
        mean = np.mean(
            [
                np.frombuffer(values, np.float32)
                for values in sorted(replicas["values"].to_pylist())
            ],
            axis=0,
        )
        return pa.table(
            {"chunk": replicas["chunk"][:1], "values": [mean.tobytes()]}, schema
        )

    def group_by_shard(df: DataFrame, shard_id: Column) -> GroupedData:
        return (
            df.withColumn("shard", shard_id)
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
        )

    sharded_examples = group_by_shard(
        examples, F.pmod(F.hash("doc_id"), F.lit(num_shards))
    )
    replicated_chunks = group_by_shard(
        chunks, F.explode(F.lit(list(range(num_shards))))
    )
    trained_chunks = sharded_examples.cogroup(replicated_chunks).applyInArrow(
        train_shard, _PARAMETER_SCHEMA
    )
    return checkpoint_and_release_shuffle(
        trained_chunks.groupBy("chunk").applyInArrow(average_chunk, _PARAMETER_SCHEMA)
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    settings: ClassifierConfig = ClassifierConfig(),
) -> Model:
    """Train a model to predict the classes 0, 1, ... in `label_column` of `labels`, using only the texts of `docs`.

    The training set is a sample of at most `settings.max_examples` labelled ids, with their full texts. Null,
    out-of-range and conflicting labels are ignored. Documents are deduplicated by id, keeping the text that sorts
    last. If the training set is empty, the model predicts uniform class probabilities.
    """
    valid_labels = get_consistent_labels(labels, label_column).filter(
        F.col("label").between(0, settings.classes - 1)
    )
    valid_labels = checkpoint_and_release_shuffle(
        lookup_join(
            docs.select(F.col("doc_id").cast("long")), valid_labels, ["doc_id"], "inner"
        ).distinct()
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", settings.max_examples, settings.seed
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = checkpoint_and_release_shuffle(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    num_examples, total_bytes = (
        examples.agg(F.count("*"), F.sum(F.octet_length("text"))).fillna(0).first()
    )
    num_shards = math.ceil(
        max(
            num_examples / settings.shard_examples,
            total_bytes / settings.shard_bytes,
            1,
        )
    )

    chunks = create_small_df(docs.sparkSession, [], _PARAMETER_SCHEMA)
    for epoch in range(settings.passes):
        chunks = _train_pass(chunks, examples, num_shards, settings, epoch)
    return _assemble_model(chunks.toArrow(), settings)


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Add a `probabilities` column with one value per class, computed from the full text without a shuffle.

    Texts that are null or have no words are scored from the bias alone. Rows are scored independently, so
    duplicate rows get the same result, other columns pass through and empty input produces empty output.
    """
    embeddings, output_weights, bias = model.layers()
    settings, bias = model.settings, bias.astype(np.float64)
    # The output layer is linear, so precomputing logits per bucket avoids averaging full embedding vectors.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        (output_weights @ embeddings.T).astype(np.float64)
    )

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        ones, mean_logits = np.ones(settings.buckets), []
        for features in _extract_features(texts, settings):
            logit_sums = np.column_stack(
                [features.totals(logits) for logits in bucket_logits.value]
            )
            mean_logits.append(
                logit_sums / np.maximum(features.totals(ones), 1)[:, None]
            )
        return to_list_array(
            _softmax(np.vstack(mean_logits) + bias).ravel(),
            np.arange(len(texts) + 1) * settings.classes,
        )

    return docs.withColumn(
        "probabilities",
        F.arrow_udf(predict_probabilities, "array<double>")(text_or_empty()),
    )
