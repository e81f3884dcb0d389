"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.session import create_small_df
from tests.support import get_test_data_dir

Document = tuple[int | None, str | None]

# The operators' internal and output column names, plus one name that requires quoting.
COLLIDING_COLUMNS = (
    "doc_key text_key units origin shard kind value start end size epoch position fingerprint n_words kept "
    "removed_spans kept_text kept_bytes personal_spans cuts probabilities label length offset queue a.b"
).split()

_DIGITS_TO_LETTERS = str.maketrans("0123456789", "etaoinsré語")


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(length: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a string of `length` random words."""
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary)).translate(_DIGITS_TO_LETTERS)
        for _ in range(length)
    )


def make_edge_case_documents(long_words: int = 30_000) -> list[Document]:
    """Build documents with null, blank and very long text, null and duplicate IDs, duplicate rows and unusual whitespace."""
    shared_text = make_random_text(60, seed=1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, f"Über ALLES İ \x1c😀\x85 {shared_text}\r\nx"),
        (6, make_random_text(70, seed=2)),
        (6, make_random_text(70, seed=2)),
        (7, make_random_text(80, seed=3)),
        (7, make_random_text(80, seed=4)),
        (None, f"{make_random_text(5, seed=5)} {shared_text}"),
        (None, None),
        (-8, f"{make_random_text(long_words, seed=6)}\n{shared_text}"),
        (9, "la " * 400),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with `COLLIDING_COLUMNS` added."""
    return with_colliding_columns(create_small_df(spark, rows, schema))


def with_colliding_columns(
    df: DataFrame, column_names: Sequence[str] = COLLIDING_COLUMNS
) -> DataFrame:
    """Add literal columns, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in column_names))


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_test_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
