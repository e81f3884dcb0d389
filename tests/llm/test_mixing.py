"""Test that source mixing is deterministic and maintains each source's share throughout the output."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from matchloom.llm import queries
from matchloom.llm.documents import KEY_COLUMNS
from matchloom.llm.mixing import cyclic_weights, build_fair_schedule, mix
from matchloom.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def weights(spark, source_weights):
    return create_small_df(
        spark, source_weights.items(), "source string, weight double"
    )


def reference_water_filling(sizes):
    source_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))
    }
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        level = (budget - sum(targets.values())) / sum(source_weights.values())
        capped_sources = [
            source
            for source, weight in source_weights.items()
            if weight * level > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * level for source, weight in source_weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del source_weights[source]


def test_weights_cycle_by_code_point_with_null_last(spark):
    rows = [(1, "", source) for source in ["😀", None, "a", "￮", "Z", "", "a"]]
    expected = [("", 3.0), ("Z", 1.0), ("a", 2.0), ("￮", 3.0), ("😀", 1.0), (None, 2.0)]
    assert (
        collect_sorted_rows(
            cyclic_weights(make_documents_df(spark, rows, SCHEMA), (3, 1, 2))
        )
        == expected
    )


def test_redistributes_excess_budget_until_targets_are_within_caps(spark):
    sizes = {"a": 10, "b": 200, "c": 50}
    rows = [(n, "word", source) for source, size in sizes.items() for n in range(size)]
    schedule_df = build_fair_schedule(
        make_documents_df(spark, rows, SCHEMA), weights(spark, {"a": 8, "b": 1, "c": 1})
    )
    counts_df = schedule_df.filter("selected").groupBy("source_size", "target").count()
    assert collect_sorted_rows(counts_df) == [
        (10, 20.0, 20),
        (50, 100.0, 100),
        (200, 270.0, 270),
    ]


def test_long_document_does_not_cause_other_sources_to_exceed_targets(spark):
    rows = [
        (0, make_random_text(1000, 0), "long"),
        *((n, "word", "short") for n in range(1, 1001)),
    ]
    mixed_df = mix(
        make_documents_df(spark, rows, SCHEMA), weights(spark, {"long": 1, "short": 1})
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("long", 1),
        ("short", 1500),
    ]


def test_every_prefix_is_proportional_regardless_of_partitioning(spark, configure):
    rows = [
        (n, make_random_text(1 + n % 9, n), ("hot", "hot", "hot", "x", None)[n % 5])
        for n in range(1500)
    ]
    docs = make_documents_df(spark, rows, SCHEMA)
    source_weights = {"hot": 0.5, "x": 0.25, None: 0.25}
    mixed_rows = collect_sorted_rows(
        mix(docs, weights(spark, source_weights)),
        "position",
        "doc_id",
        "epoch",
        "source",
        "text",
    )
    sizes = [len(split_words(text)) for *_, text in mixed_rows]
    assert [row[0] for row in mixed_rows] == [0, *accumulate(sizes[:-1])]
    assert (
        0 <= 1.5 * sum(len(split_words(text)) for _, text, _ in rows) - sum(sizes) < 9
    )
    running_totals = Counter()
    for (position, _, _, source, _), size in zip(mixed_rows, sizes):
        assert all(
            abs(running_totals[name] - weight * position) <= 18
            for name, weight in source_weights.items()
        )
        running_totals[source] += size
    epochs = [epoch for _, _, epoch, source, _ in mixed_rows if source == "x"]
    assert epochs == sorted(epochs) and [row[1] for row in mixed_rows[:50]] != sorted(
        row[1] for row in mixed_rows[:50]
    )

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    rerun_df = mix(docs.repartition(5), weights(spark, source_weights))
    assert (
        collect_sorted_rows(rerun_df, "position", "doc_id", "epoch", "source", "text")
        == mixed_rows
    )


def test_schedule_matches_per_source_queue_reference(spark, tiny_feeds):
    docs = queries.read_table(spark, tiny_feeds, "documents")
    schedule_df = build_fair_schedule(docs, cyclic_weights(docs, (3, 1, 2)))
    entries = (
        schedule_df.withColumn("draw", F.xxhash64(F.lit(0), "epoch", *KEY_COLUMNS))
        .orderBy("epoch", "draw")
        .collect()
    )
    rows = read_sample_rows("documents", "doc_id", "source", "text", scale="sf0.001")
    sources = {row[0]: row[1] for row in rows}
    sizes = {row[0]: len(split_words(row[2])) for row in rows}
    totals = Counter()
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size

    finish_times = []
    for source, target in reference_water_filling(totals).items():
        allocated = 0
        first_skipped = None
        excluded_sizes = {0}
        for doc_id, epoch in (
            (entry.doc_id, entry.epoch)
            for entry in entries
            if sources[entry.doc_id] == source
        ):
            if (
                sizes[doc_id] not in excluded_sizes
                and allocated + sizes[doc_id] <= target
            ):
                allocated += sizes[doc_id]
                finish_times.append((allocated / target, doc_id, epoch))
            elif sizes[doc_id]:
                first_skipped = first_skipped or (doc_id, epoch)
            if first_skipped:
                excluded_sizes.add(sizes[doc_id])
        if (
            first_skipped
            and allocated + sizes[first_skipped[0]] - target < target - allocated
        ):
            finish_times.append(
                ((allocated + sizes[first_skipped[0]]) / target, *first_skipped)
            )

    ordered_entries = [entry[1:] for entry in sorted(finish_times)]
    end_offsets = accumulate(sizes[doc_id] for doc_id, _ in ordered_entries)
    expected = [
        entry
        for entry, end in zip(ordered_entries, end_offsets)
        if end <= 1.5 * totals.total()
    ]
    selected = sorted(
        (entry.position, entry.doc_id, entry.epoch)
        for entry in entries
        if entry.selected
    )
    assert [entry[1:] for entry in selected] == expected


def test_smaller_documents_fill_budget_when_long_document_would_exceed_target(spark):
    rows = [
        (size, make_random_text(size, size), "web")
        for size in (*range(1, 30), *range(3000, 3030))
    ]
    schedule_df = build_fair_schedule(
        make_documents_df(spark, rows, SCHEMA),
        weights(spark, {"web": 1}),
        0.003,
        max_epochs=1,
    )
    selected_size, target = (
        schedule_df.filter("selected").agg(F.sum("size"), F.max("target")).first()
    )
    assert 0.98 * target < selected_size <= target


def test_mix_handles_edge_case_rows(spark):
    rows = [
        *((*row, None) for row in make_edge_case_documents()),
        (30, "no weight", "other"),
        (31, "zero weight", "zero"),
    ]
    mixed_df = mix(
        make_documents_df(spark, rows, SCHEMA),
        weights(spark, {None: 1, "zero": 0, "absent": 5}),
        budget_share=3,
    )
    expected = [row for row in rows if row[2] is None and split_words(row[1])] * 2
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "text", "source")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [], SCHEMA)
    assert mix(docs, cyclic_weights(docs, (3, 1, 2))).collect() == []


def test_source_mix_query_on_sample_data(spark, sample_feeds):
    sizes_by_source = defaultdict(dict)
    for doc_id, text, source in read_sample_rows(
        "documents", "doc_id", "text", "source"
    ):
        sizes_by_source[source][doc_id] = len(split_words(text))
    targets = reference_water_filling(
        {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    )
    actual = {
        row.doc_id: row for row in queries.source_mix(spark, sample_feeds).collect()
    }
    for source, sizes in sizes_by_source.items():
        for doc_id, size in sizes.items():
            assert actual[doc_id][1:4] == (
                size,
                sum(sizes.values()),
                pytest.approx(targets[source]),
            )
            assert actual[doc_id].taken in (0, size, 2 * size)
        assert abs(
            sum(actual[doc_id].taken for doc_id in sizes) - targets[source]
        ) < max(sizes.values())
