"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The queries report on every row and replace large outputs with counts and digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm import (
    classifier,
    licenses,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality_rules,
    simhash,
)
from matchloom.llm.documents import let, text_or_empty, split_words
from matchloom.llm.filter_audit import audit_filters, flag_exact_duplicates
from matchloom.llm.manifest import build_manifest
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.llm.substrings import remove_repeated_windows
from matchloom.llm.suffixes import remove_repeated_bytes
from matchloom.llm.text_statistics import with_statistics
from matchloom.llm.tokens import tokenize_into_pieces
from matchloom.llm.vector_index import build_index
from matchloom.operators.joins import lookup_join

SOURCE_WEIGHTS = (3, 1, 2)
SEQUENCE_LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"

_QUERY_ID_MODULUS = 20
_NUM_FOLDS = 5
_MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % _QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(query_vectors, build_index(embeddings), k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words selected per document in a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    docs = read_table(spark, folder, "documents")
    schedule = mixing.build_fair_schedule(
        docs,
        mixing.cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )
    per_row = schedule.groupBy("row_id", "doc_id", "size", "source_size", "target").agg(
        (F.count_if("selected") * F.col("size")).alias("taken"),
        F.min(F.when(F.col("selected"), F.col("position"))).alias("first_position"),
    )
    return per_row.drop("row_id")


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all 35-word windows that occur more than once."""
    cleaned = remove_repeated_windows(_read_texts(spark, folder), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good, excluding the 20% `held_out` split from training."""
    docs = _read_texts(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)
    model = classifier.train(
        docs, read_table(spark, folder, "labels").filter(~held_out), "quality"
    )
    score = F.col("probabilities")[1]
    predicted = (score >= _MIN_QUALITY_SCORE).cast("int")
    return classifier.classify(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.find_duplicate_groups(
        _read_texts(spark, folder), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all 100-byte substrings that have an earlier occurrence."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_texts(spark, folder), min_length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strict PII matches as counts by kind and a digest, plus all spans as `kind:start:end`."""
    strict_spans = F.filter("personal_spans", lambda span: ~span["learned"])

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *map(count_strict_spans, personal_data.PII_KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of `TOKENIZER` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return the sequence assignment of each tokenized piece of `docs`, with a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(tokenizer_folder), SEQUENCE_LENGTH, end_id=0
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `packing_plan` for all documents, using 2048-token sequences."""
    return packing_plan(_read_texts(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and any rejection reason."""
    statistics = checkpoint_and_release_shuffle(
        with_statistics(_read_texts(spark, folder)).drop("text")
    )
    rules = quality_rules.learn_rules(statistics, read_table(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license mention positions and the labels of all licenses it mentions or quotes."""
    hit_positions = F.col("phrase_hits")["word"]
    return licenses.scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_base"),
        F.array_min(hit_positions).alias("first_word"),
        F.array_max(hit_positions).alias("last_word"),
        F.array_join(licenses.distinct_labels("phrase_hits"), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report total, good and toxic removals per language for every ordering of five common filters.

    A rejects texts under 200 words, B those with under 50% distinct words, C those with over 3% capitals, D those
    with any of `#$%&*|`, and E exact duplicates after the first. A document is good or toxic if any of its labels is.
    """
    text = text_or_empty()

    def evaluate_word_filters(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        n_distinct = F.size(F.array_distinct(words)).cast("long")
        return F.struct(
            (n_words < 200).alias("A"), (100 * n_distinct < 50 * n_words).alias("B")
        )

    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    n_chars = F.length(text).cast("long")
    flagged_docs = flag_exact_duplicates(
        read_table(spark, folder, "documents"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "lang",
        let(split_words(text), evaluate_word_filters).alias("by_words"),
        (100 * n_capitals > 3 * n_chars).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    labels = read_table(spark, folder, "labels").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    labels = labels.agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    failures = dict(
        zip(
            "ABCDE", map(F.col, ["by_words.A", "by_words.B", "C", "D", "is_later_copy"])
        )
    )
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        lookup_join(flagged_docs, labels, ["doc_id"]), failures, F.col("lang"), losses
    )


def verification_report(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each row's digests in the manifest of `original` and the Merkle root recomputed from its row in `copy`."""
    results = build_manifest(original).verify(copy)
    proof_digest = F.sha2(F.concat_ws("", "proof"), 256).alias("proof_sha256")
    recomputed_root = F.col("version_root").alias("folded_root")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, recomputed_root, "verified"
    )
