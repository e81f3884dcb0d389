"""Shared helpers for corpus operators: tokenization, document keys and joining results back to documents.

A document table has an integer `doc_id` and a `text`. Both are nullable and ids need not be unique, so operators
identify a document by a composite *key*: its id and a hash of its text. A null text is treated as empty, and a null
id sorts last. Operators work on narrow tables of keys and never see a table's other columns.
Columns they add to the documents replace existing columns of the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ("doc_key", "text_key")

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression inside a lambda, whether written there or inlined by the optimizer, is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `[start, end)` spans. Starts and ends must both be in ascending order."""

    def merge(sorted_spans: Column) -> Column:
        opening_spans = F.filter(
            sorted_spans,
            lambda current, i: F.coalesce(
                current["start"] > F.get(sorted_spans, i - 1)["end"], F.lit(True)
            ),
        )
        closing_spans = F.filter(
            sorted_spans,
            lambda current, i: F.coalesce(
                F.get(sorted_spans, i + 1)["start"] > current["end"], F.lit(True)
            ),
        )
        return F.zip_with(
            opening_spans,
            closing_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(spans, merge)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval `[start, end)`."""
    return F.struct(start.alias("start"), end.alias("end"))


def document_key(*extra_columns: str) -> list[Column]:
    """Return the expressions for `KEY_COLUMNS`. Documents that differ in any of `extra_columns` get different keys."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [
        doc_key.alias("doc_key"),
        F.xxhash64(text_or_empty(), *extra_columns).alias("text_key"),
    ]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(
    docs: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    extra_columns: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Join `docs` to `annotations` on the document key, adding the non-key columns of `annotations`.

    `extra_columns` is passed to `document_key`. If `distinct` is set, `docs` is deduplicated by key first.
    """
    join_keys = [unused_column_name(docs, name) for name in KEY_COLUMNS]
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_key(*extra_columns))))
    keyed_docs = keyed_docs.drop(
        *(name for name in annotations.columns if name not in KEY_COLUMNS)
    )
    if distinct:
        keyed_docs = keyed_docs.dropDuplicates(join_keys)
    return keyed_docs.join(
        annotations.withColumnsRenamed(dict(zip(KEY_COLUMNS, join_keys))),
        join_keys,
        how,
    ).drop(*join_keys)


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, null labels and ids with conflicting labels."""
    non_null_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("given")
    ).dropna()
    label_ranges = non_null_labels.groupBy("doc_id").agg(
        F.min("given").alias("label"), F.max("given").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")
