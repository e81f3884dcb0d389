"""Read records in parallel from large multiline CSV files (those with line breaks inside quoted values).

Spark reads such a file in one task, since a task that starts mid-file cannot tell whether it is inside quotes.
Here tasks read plain lines in *blocks* and compute each block's final quote state for both possible initial states.
A window function then resolves the actual initial states. Only records at block boundaries are shuffled and merged.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.session import materialize, create_small_df
from matchloom.sources import filesystem, formats
from matchloom.sources.filesystem import StoredFile

# As in Spark's reader, a quote opens a value only at the start of a field. A stray quote is treated as a literal.
_QUOTED_CONTENT = '(?:[^"]|"")*'
_UNQUOTED_FIELD = '(?:[^,"][^,]*)?'
_OPENS_QUOTE = f'(?:(?:"{_QUOTED_CONTENT}")?{_UNQUOTED_FIELD},)*"{_QUOTED_CONTENT}'
_STAYS_IN_QUOTES = f'{_QUOTED_CONTENT}(?:"{_UNQUOTED_FIELD},{_OPENS_QUOTE})?'

_FIRST_LINE = re.compile(rb"[^\r\n]+(\r?\n)")
_BLOCK_KEY = ("source", "start", "block")
_BLOCK_SCHEMA = "source int, start long, block long, opens long, stays_open long, size long, packed binary"
_FRAGMENT_SCHEMA = (
    "source int, start long, block long, place long, closes boolean, record binary"
)


def detect_line_ending(head: bytes) -> bytes | None:
    """Return the first line ending in a file's leading bytes, or None if that line is blank or has no line feed."""
    match = _FIRST_LINE.match(head.removeprefix(b"\xef\xbb\xbf"))
    return match and match[1]


def _ends_in_quotes(lines: pa.Array) -> list[np.ndarray]:
    """Flag lines that end inside quotes. Return two 0/1 arrays, for starting outside and inside quotes respectively."""
    opens, stays_open = (
        np.asarray(pc.match_substring_regex(lines, rf"\A{pattern}\z"))
        for pattern in (_OPENS_QUOTE, _STAYS_IN_QUOTES)
    )
    # A line with the same final state for both initial states resets the state, so earlier lines have no effect.
    flips = np.cumsum(opens)
    resets = opens == stays_open
    return [
        (flips - np.maximum.accumulate(np.where(resets, flips - opens, -initial_state)))
        % 2
        for initial_state in (0, 1)
    ]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one compressed block for each run of lines from the same file split within a batch."""
    for batch_index, batch in enumerate(batches):
        source = batch["source"].to_numpy()
        start = batch["start"].to_numpy()
        boundaries = np.flatnonzero(np.diff(source) | np.diff(start)) + 1
        for first, end in pairwise([0, *boundaries, len(batch)]):
            lines = batch["line"][first:end]
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines), b"\n"
            )[0].as_buffer()
            opens, stays_open = (states[-1:] for states in _ends_in_quotes(lines))
            block_key = {
                "source": source[[first]],
                "start": start[[first]],
                "block": [batch_index],
            }
            payload = {
                "size": [text.size],
                "packed": [pa.compress(text, "zstd", asbytes=True)],
            }
            yield pa.record_batch(
                {**block_key, "opens": opens, "stays_open": stays_open, **payload}
            )


def _split_blocks(
    batches: Iterator[pa.RecordBatch], at_edges: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each block's first record and any incomplete last record if `at_edges`, otherwise the remaining records."""
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        text = pa.decompress(block["packed"], block["size"], "zstd", asbytes=True)
        lines = pc.split_pattern(pa.array([text]), "\n").flatten()
        ends_record = _ends_in_quotes(lines)[block["starts_inside"]] == 0
        offsets = np.r_[0, np.flatnonzero(ends_record[:-1]) + 1, len(lines)].astype(
            np.int32
        )
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        positions = np.arange(len(records))
        ends_record = ends_record[offsets[1:] - 1]
        keys = {
            name: np.full(
                len(records), block[name], np.int32 if name == "source" else np.int64
            )
            for name in _BLOCK_KEY
        }
        fragments = pa.record_batch(
            {**keys, "place": positions, "closes": ends_record, "record": records}
        )
        yield fragments.filter(((positions == 0) | ~ends_record) == at_edges)


def _resolve_quote_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (`starts_inside`), using the same logic as `_ends_in_quotes`."""
    file_window = Window.partitionBy("source").orderBy("start", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    with_flips = blocks.withColumn(
        "flips", F.coalesce(F.sum("opens").over(preceding_window), F.lit(0))
    )
    flips_at_reset = F.max(
        F.when(F.col("opens") == F.col("stays_open"), F.col("flips"))
    ).over(preceding_window)
    return with_flips.select(
        *_BLOCK_KEY,
        ((F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2).alias(
            "starts_inside"
        ),
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge block-boundary fragments into records, dropping each file's first record (the header)."""
    file_window = Window.partitionBy("source").orderBy("start", "block", "place")
    numbered = fragments.withColumn(
        "number", F.count_if("closes").over(file_window) - F.col("closes").cast("int")
    )
    parts = F.sort_array(F.collect_list(F.struct("start", "block", "place", "record")))[
        "record"
    ]
    records = numbered.filter("number > 0").groupBy("source", "number")
    return records.agg(
        F.bool_or("closes").alias("closes"), F.array_join(parts, "\n").alias("record")
    ).drop("number")


def _build_source_lookup(
    spark: SparkSession, line_endings: dict[StoredFile, bytes]
) -> DataFrame:
    rows = [
        (
            source_id,
            file.uri,
            ending == b"\r\n",
            filesystem.read_tail(spark, file, 1) == b"\n",
        )
        for source_id, (file, ending) in enumerate(line_endings.items())
    ]
    return F.broadcast(
        create_small_df(
            spark,
            rows,
            "source int, file string, has_returns boolean, ends_in_break boolean",
        )
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], line_endings: dict[StoredFile, bytes]
) -> DataFrame:
    """Read each non-header `record` and its `file` from uncompressed CSV files, given each file's line ending.

    `text` is the record as Spark's reader would parse it, with the file's line endings normalized to LF.
    """
    sources = _build_source_lookup(spark, line_endings)
    lines = spark.read.text(list(paths), lineSep="\n").select(
        formats.file_uri().alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
    )
    # File splits depend on the cores available at the time, so a second scan could produce different blocks.
    blocks = materialize(
        lines.join(sources, "file")
        .select("source", "start", "line")
        .mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
    )
    blocks = blocks.join(
        F.broadcast(materialize(_resolve_quote_states(blocks))), list(_BLOCK_KEY)
    )

    def extract_fragments(at_edges: bool) -> DataFrame:
        fragments = blocks.mapInArrow(
            partial(_split_blocks, at_edges=at_edges), _FRAGMENT_SCHEMA
        )
        return fragments.withColumn("record", F.col("record").cast("string"))

    records = (
        extract_fragments(False)
        .select("source", "closes", "record")
        .union(_merge_fragments(extract_fragments(True)))
    )
    # An unterminated quoted value also includes the file's trailing newline.
    record = F.concat(
        "record", F.when(F.expr("ends_in_break AND NOT closes"), "\n").otherwise("")
    )
    text = F.when(
        F.col("has_returns"), F.regexp_replace(record, r"\r(?=\n|\z)", "")
    ).otherwise(record)
    is_blank = (F.col("record") == "") | (
        F.col("has_returns") & (F.col("record") == "\r")
    )
    return (
        records.join(sources, "source")
        .filter(~is_blank)
        .select("file", record.alias("record"), text.alias("text"))
    )
