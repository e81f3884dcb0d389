"""Best-fit packing of document pieces into fixed-length training sequences, without splitting any piece."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchloom.llm.arrays import lengths_to_offsets, find_run_boundaries
from matchloom.llm.bins import minimize_bins
from matchloom.llm.documents import text_or_empty
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.llm.tokens import TokenChunker

SHARD_PIECES = 10_000
SHARD_SEQUENCES = 2_000

_SEQUENCES_PER_BATCH = 256


def _pack_shard(
    pieces: pa.Table, tie_breakers: Sequence[str], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack a shard and return its row indices in sequence order, each row's offset, and the piece count per sequence.

    Pieces of equal length are assigned to slots by the `tie_breakers` columns rather than by input order.
    """
    bins = minimize_bins(pieces["length"].to_pylist(), capacity)
    # Shuffle the bins: best fit emits the sequences with the longest pieces first, which would bias the training order.
    bins = [bins[i] for i in np.random.default_rng(0).permutation(len(bins))]
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    counts = np.fromiter(map(len, bins), np.int64)
    row_indices = np.empty_like(slot_lengths)
    shard_offsets = lengths_to_offsets(slot_lengths)[:-1]
    row_indices[np.argsort(slot_lengths, kind="stable")] = pc.sort_indices(
        pieces, [(key, "ascending") for key in ("length", *tie_breakers)]
    )
    return (
        row_indices,
        shard_offsets
        - np.repeat(shard_offsets[lengths_to_offsets(counts)[:-1]], counts),
        counts,
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack pieces by `length` into as few sequences of `capacity` tokens as the search can find.

    Adds `sequence_id` and `offset`, the piece's position in the sequence, contiguous from 0. All other columns are
    preserved. Pieces are randomly partitioned into shards of about `shard_pieces`, so that each has the corpus's length
    distribution, and the shards are packed in parallel by `minimize_bins`. Sharding costs about one partially filled
    sequence per shard.

    Ties on length are broken by a hash of the piece's columns, so a shard retried after a failure produces the same
    result regardless of input row order.

    Duplicate rows are separate pieces, existing columns of the same name are replaced, and empty input gives empty
    output. Raises ValueError if a length is null or outside 1 to `capacity`, which `tokenize_into_pieces` never emits.
    """
    piece = F.struct("*").alias("piece")
    row_hash = F.xxhash64(F.monotonically_increasing_id()).alias("draw")
    checkpointed = checkpoint_and_release_shuffle(
        pieces.drop("sequence_id", "offset").select("length", piece, row_hash)
    )
    total_count, valid_count = checkpointed.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_indices, offsets, counts = _pack_shard(shard, ["content"], capacity)
        sequence_ids = shard["shard"][0].as_py() << 32 | np.repeat(
            np.arange(len(counts)), counts
        )
        return pa.table(
            {
                "piece": shard["piece"].take(row_indices),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    shard_id = F.pmod("draw", F.lit(max(math.ceil(total_count / shard_pieces), 1)))
    sharded = checkpointed.withColumns(
        {"shard": shard_id, "content": F.xxhash64(F.col("piece").cast("string"))}
    ).drop("draw")
    schema = (
        StructType([checkpointed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the output of `pack` into one row per sequence, with its `token_ids`, `doc_ids` and piece `offsets`.

    Other columns are ignored, and empty input gives empty output.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _group_by_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_boundaries(batch["run"].to_numpy()))
    )
    return groupby(slices, lambda batch: batch["run"][0].as_py())


def _split_into_shards(
    pieces: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Split a stream of pieces wherever the cumulative token count crosses a multiple of `shard_tokens`."""

    def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        token_offset = 0
        for batch in pieces:
            starts = token_offset + lengths_to_offsets(batch["length"].to_numpy())
            shard_ids, token_offset = starts[:-1] // shard_tokens, starts[-1]
            yield from (
                (shard_ids[start], batch[start:end])
                for start, end in pairwise(find_run_boundaries(shard_ids))
            )

    return (
        pa.Table.from_batches(batch for _, batch in shard)
        for _, shard in groupby(iter_shard_slices(), lambda item: item[0])
    )


def _build_sequence_batches(
    shard: pa.Table, run_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    row_indices, offsets, counts = _pack_shard(
        shard, ["doc_id", "piece", "token_ids"], capacity
    )
    [pieces], sequence_bounds = shard.combine_chunks().to_batches(), lengths_to_offsets(
        counts
    )
    for start in range(0, len(counts), _SEQUENCES_PER_BATCH):
        bounds = sequence_bounds[start : start + _SEQUENCES_PER_BATCH + 1]
        batch_slice, list_offsets = slice(bounds[0], bounds[-1]), pa.array(
            bounds - bounds[0], pa.int32()
        )
        packed = pieces.take(row_indices[batch_slice])
        columns = (
            packed["token_ids"],
            packed["doc_id"],
            packed["piece"],
            pa.array(offsets[batch_slice]),
        )
        token_ids, *list_columns = (
            pa.ListArray.from_arrays(list_offsets, column) for column in columns
        )
        yield pa.record_batch(
            [
                pa.repeat(run_id, len(token_ids)),
                pc.binary_join(token_ids, pa.scalar(b"")),
                *list_columns,
            ],
            ["run", "token_ids", "doc_ids", "pieces", "offsets"],
        )


def pack_in_order(
    docs: DataFrame,
    run_col: Column,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Tokenize and pack documents that are already in training order into sequences, without a shuffle.

    `run_col` numbers the runs of consecutive rows, as `steps.file_order_id` does. Each run is tokenized into pieces,
    which are split into consecutive shards of about `shard_sequences` sequences and packed as in `pack`. A piece
    therefore moves only within its shard, and sorting by `run` and then `sequence_id` preserves the order across
    shards. Every sequence has its `token_ids`, and the `doc_ids`, `pieces` and `offsets` of its contents.

    Null, empty and very long texts and duplicate rows are handled as in `tokenize_into_pieces`. Ties on length are
    broken by document id, piece number and content. Other columns are ignored, and empty input gives empty output.
    """
    chunker = TokenChunker(docs.sparkSession, tokenizer_path, capacity, end_id)

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, texts in _group_by_run(batches):
            for shard in _split_into_shards(
                chunker.pieces(texts), shard_sequences * capacity
            ):
                yield from _build_sequence_batches(shard, run_id, capacity)

    run_col = F.coalesce(run_col.cast("long"), F.lit(0)).alias("run")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), run_col
    )
    schema = "run long, token_ids binary, doc_ids array<long>, pieces array<int>, offsets array<long>"
    return texts.mapInArrow(pack_runs, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
