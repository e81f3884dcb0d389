"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the input table directory. All but the
last return the `DOCUMENT_COLUMNS` and drop any others. Every stage handles nulls in any column, very long
texts, ties, duplicate rows and empty input; the operators' docstrings describe the result for each case.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm import mixing, packing, personal_data, quality_rules, simhash
from matchloom.llm.queries import (
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    read_table,
    get_tokenizer_path,
)
from matchloom.llm.steps import bounded_sample, phase, file_order_id
from matchloom.llm.text_statistics import with_statistics
from matchloom.session import build_session, new_work_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_labels: int = 200_000
) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    The rules are learned from at most `max_labels` labelled documents in `sf_dir`. This limit allows their ids
    to be broadcast, which avoids shuffling the text.
    """
    labels = read_table(spark, sf_dir, "labels")
    sampled_ids = F.broadcast(
        bounded_sample(labels.select("doc_id").distinct(), "doc_id", max_labels, seed=0)
    )
    labelled_docs = (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .join(sampled_ids, "doc_id", "left_semi")
    )
    rules = quality_rules.learn_rules(with_statistics(labelled_docs), labels)
    evaluated_docs = quality_rules.apply_rules(
        with_statistics(docs.select(*DOCUMENT_COLUMNS)), rules
    )
    return evaluated_docs.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and adjust `n_chars` by the change in text length. No rows are dropped."""
    docs_with_length = docs.select(
        *DOCUMENT_COLUMNS, F.length("text").alias("length_before")
    )
    length_delta = F.coalesce(F.length("text") - F.col("length_before"), F.lit(0))
    return (
        personal_data.redact(docs_with_length)
        .withColumn("n_chars", F.col("n_chars") + length_delta)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to 150% of the word count, in training order. Each document appears at most twice."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed_docs = mixing.mix(
        docs,
        mixing.cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )
    return mixed_docs.orderBy("position").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of token ids. Sorting by `run` and `sequence_id` follows the mixing order."""
    return packing.pack_in_order(
        docs, file_order_id(), get_tokenizer_path(), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the `STAGES` to the documents in `sf_dir` and return the training sequences.

    Each stage's result is written to `<output_dir>/<stage>` and read back. `output_dir` must be a new directory,
    and defaults to one under the cluster's shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with phase(spark):
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.out)
