"""Test that packing preserves token ids exactly and that local search uses fewer sequences than best fit alone."""

import os
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchloom.llm import queries
from matchloom.llm.bins import pack_best_fit, minimize_bins, improve_packing
from matchloom.llm.packing import pack, pack_in_order, assemble_sequences
from matchloom.llm.steps import file_order_id
from matchloom.llm.tokens import tokenize_into_pieces
from matchloom.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, length, tokenizer_name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), length)):
            yield doc_id, piece_index, start, len(ids[start : start + length]), ids[
                start : start + length
            ].tobytes()


def unpack_pieces(rows):
    """Yield the document id, piece index and token ids of each piece in the output of `pack_in_order`."""
    for row in rows:
        parts = np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        yield from zip(
            row.doc_ids, row.pieces, (part.tobytes() for part in parts), strict=True
        )


def count_gapless_sequences(packed_df, capacity):
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        pieces_by_sequence[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in pieces_by_sequence.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(pieces_by_sequence)


@pytest.mark.parametrize(
    "before, after",
    [
        pytest.param([[6], [4]], [[4, 6]], id="move"),
        pytest.param([[6, 3], [4, 4], [3]], [[3, 3, 4], [4, 6]], id="one for one"),
        pytest.param([[4, 5], [3, 3], [5]], [[3, 3, 4], [5, 5]], id="either exchange"),
    ],
)
def test_local_search_reduces_bin_count(before, after):
    assert sorted(map(sorted, improve_packing(before, 10))) == after


def test_local_search_swaps_two_items_for_one():
    assert sorted(
        map(sorted, improve_packing([[60, 35], [20, 20, 50], [15]], 100))
    ) == [[15, 35, 50], [20, 20, 60]]
    assert sorted(
        map(sorted, improve_packing([[50, 22, 23], [50, 40], [15]], 100))
    ) == [[15, 22, 23, 40], [50, 50]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_local_search_preserves_items_and_never_lowers_squared_fill(sizes):
    initial_bins = pack_best_fit(sizes, 40)
    bins = improve_packing(initial_bins, 40)
    assert Counter(chain.from_iterable(bins)) == Counter(sizes) and all(
        0 < sum(items) <= 40 for items in bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_local_search_recovers_most_space_wasted_by_best_fit():
    rng = random.Random(0)
    sizes = [rng.randint(400, 900) for _ in range(3000)]
    initial_bins = pack_best_fit(sorted(sizes, reverse=True), 2048)
    lower_bound = sum(sizes) / 2048
    assert (
        len(minimize_bins(sizes, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_small_cases_nearly_always_reach_the_exact_optimum():
    @cache
    def count_optimal_bins(sizes: tuple[int, ...], free_space: int = 0) -> int:
        def count_bins_starting_with(i: int) -> int:
            remaining = sizes[:i] + sizes[i + 1 :]
            fits = sizes[i] <= free_space
            return (
                count_optimal_bins(remaining, free_space - sizes[i])
                if fits
                else 1 + count_optimal_bins(remaining, 30 - sizes[i])
            )

        return min(map(count_bins_starting_with, range(len(sizes))), default=0)

    rng = random.Random(1)
    cases = [tuple(sorted(rng.randint(5, 18) for _ in range(8))) for _ in range(100)]
    excess_counts = Counter(
        len(minimize_bins(list(sizes), 30)) - count_optimal_bins(sizes)
        for sizes in cases
    )
    assert set(excess_counts) <= {0, 1} and excess_counts[1] <= 2


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_match_full_text_tokenization(spark, name):
    edge_case_text = "x ^ 2^ ^^ <|endoftext|>a <|ENDOFTEXT|> e ́é ΟΔΟΣ. it 's IT'S !, a., b'. 12,5\x00 Éa, İa."
    rows = [*make_edge_case_documents(), (40, edge_case_text)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(name), max_length=401
    )
    assert collect_sorted_rows(pieces_df) == sort_rows(expected_pieces(rows, 401, name))


def test_characters_next_to_letters_and_punctuation_match_reference_tokenizer(spark):
    characters = [
        chr(code_point) for code_point in (*range(0x3400), *range(0xF900, 0x10000))
    ]
    phrases = [f"A{char}. {char}, {char}b" for char in characters]
    rows = [
        (start, " ".join(phrases[start : start + 64]))
        for start in range(0, len(phrases), 64)
    ]
    assert collect_sorted_rows(
        tokenize_into_pieces(make_documents_df(spark, rows), get_tokenizer_path())
    ) == sort_rows(expected_pieces(rows, 2048))


@pytest.mark.parametrize("text", [None, "", " \n"])
def test_null_or_blank_text_yields_only_eos_token(spark, text):
    assert collect_sorted_rows(
        tokenize_into_pieces(
            make_documents_df(spark, [(1, text)]), get_tokenizer_path()
        )
    ) == [(1, 0, 0, 1, bytes(4))]


def test_assembled_sequences_preserve_all_pieces(spark):
    rows = make_edge_case_documents(long_words=2000)
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(), max_length=64
    )
    packed_df = pack(
        with_colliding_columns(pieces_df, ["shard", "offset", "a.b"]),
        capacity=64,
        shard_pieces=50,
    )
    assert (
        count_gapless_sequences(packed_df, 64) == assemble_sequences(packed_df).count()
    )
    unpacked = [
        (doc_id, ids.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        )
    ]
    assert Counter(unpacked) == Counter(
        (piece[0], piece[-1]) for piece in expected_pieces(rows, 64)
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(i % 9, f"word {'abcdefghijkl'[i]}") for i in range(12)]

    def collect_placements(input_rows: list[tuple]) -> tuple[list, list]:
        docs = make_documents_df(spark, input_rows).coalesce(1)
        packed_df = pack(tokenize_into_pieces(docs, get_tokenizer_path()), capacity=6)
        return (
            collect_sorted_rows(packed_df),
            pack_in_order(docs, F.lit(0), get_tokenizer_path(), capacity=6).collect(),
        )

    assert collect_placements(rows) == collect_placements(rows[::-1])


def test_pack_in_order_preserves_all_pieces_of_edge_case_rows(spark):
    rows = make_edge_case_documents(long_words=9000)
    packed = pack_in_order(
        make_documents_df(spark, rows),
        F.col("doc_id") % 2,
        get_tokenizer_path(),
        32,
        shard_sequences=300,
    )
    packed = packed.collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert all(row.offsets[0] == 0 and len(row.token_ids) <= 4 * 32 for row in packed)
    assert Counter(unpack_pieces(packed)) == Counter(
        (*piece[:2], piece[-1]) for piece in expected_pieces(rows, 32)
    )
    assert (
        pack_in_order(
            make_documents_df(spark, []), file_order_id(), get_tokenizer_path()
        ).collect()
        == []
    )


def test_pack_in_order_approximately_preserves_file_order_across_shards(
    spark, configure, tmp_path
):
    rows = [(i, make_random_text(1 + i // 100 + i % 3, i, 50)) for i in range(900)]
    partitioned_df = create_small_df(
        spark, rows, "doc_id long, text string"
    ).repartitionByRange(5, "doc_id")
    partitioned_df.sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mix"))
    configure({"spark.sql.files.minPartitionNum": "2"})
    docs = spark.read.parquet(str(tmp_path / "mix"))
    packed_df = pack_in_order(
        docs, file_order_id(), get_tokenizer_path(), capacity=40, shard_sequences=5
    )
    doc_ids = [
        doc_id
        for row in packed_df.orderBy("run", "sequence_id").collect()
        for doc_id in row.doc_ids
    ]
    assert (
        sorted(doc_ids) == list(range(900))
        and max(abs(doc_id - position) for position, doc_id in enumerate(doc_ids)) < 100
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    packed_df = pack(
        create_small_df(spark, [(1, 5)] * 1000, "doc_id long, length long"),
        capacity=10,
        shard_pieces=100,
    )
    shard_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
    )
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 150


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(create_small_df(spark, [(3,), (length,)], "length long"), capacity=10)


def test_queries_module_imports_without_tokenizers_package():
    script = (
        "import sys; sys.modules['tokenizers'] = None; import matchloom.llm.queries"
    )
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[2]
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(make_documents_df(spark, [])).collect() == []


def test_packed_pieces_query_on_sample_data(spark, sample_feeds):
    pieces = list(
        expected_pieces(read_sample_rows("documents", "doc_id", "text"), 2048)
    )
    packed_df = queries.packed_pieces(spark, sample_feeds)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    )
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= 1.01 * sum(piece[3] for piece in pieces) / 2048
    )
