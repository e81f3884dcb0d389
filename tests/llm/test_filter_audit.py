"""Test the filter audit against a brute-force run of every filter order. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from matchloom.llm import queries
from matchloom.llm.filter_audit import (
    audit_filters,
    find_cheapest_orders,
    flag_exact_duplicates,
)
from matchloom.session import create_small_df
from matchloom.sql_specs import load_sql_spec
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_audit(rows: list[tuple], filter_ids: str) -> list[tuple]:
    """Compute the audit by brute force. Each row has a group, a set of failed filter IDs and one flag per loss metric."""
    result = []
    for group in {row[0] for row in rows}:
        group_rows, steps, shapley = (
            [row for row in rows if row[0] == group],
            [],
            Counter(),
        )
        for order in permutations(filter_ids):
            remaining, already_removed = group_rows, []
            for step, filter_id in enumerate(order, start=1):
                removed = [row for row in remaining if filter_id in row[1]]
                remaining = [row for row in remaining if filter_id not in row[1]]
                redundant_count = sum(filter_id in row[1] for row in already_removed)
                unique_count = sum(row[1] == {filter_id} for row in group_rows)
                loss_counts = [
                    sum(row[i] for row in removed) for i in range(2, len(group_rows[0]))
                ]
                steps.append(
                    (
                        filter_id,
                        (
                            group,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            redundant_count,
                            unique_count,
                            *loss_counts,
                        ),
                    )
                )
                already_removed, shapley[filter_id] = (
                    already_removed + removed,
                    shapley[filter_id] + len(removed),
                )
        result += [(*counts, shapley[filter_id]) for filter_id, counts in steps]
    return sort_rows(result)


@pytest.mark.parametrize("letters", ["x", "zyx", "ABCDEF"])
def test_audit_matches_reference_for_varying_filter_counts(spark, letters):
    rng = random.Random(1)
    flag_values = [True, False, False, None]
    rows = [
        (
            rng.choice(["a", "a", "b", "", None]),
            rng.choices(flag_values, k=len(letters)),
            rng.choice(flag_values),
        )
        for _ in range(150)
    ]
    df = create_small_df(
        spark, rows, "source string, fails array<boolean>, kept boolean"
    )
    df = with_colliding_columns(df, ["part", "cell", "counts", "step"])
    fail_conditions = {
        filter_id: F.col("fails")[i] for i, filter_id in enumerate(letters)
    }
    audit_df = audit_filters(
        df, fail_conditions, F.col("source"), {"wanted_lost": F.col("kept")}
    )
    reference_rows = [
        (
            group or "",
            {filter_id for filter_id, failed in zip(letters, fail_flags) if failed},
            bool(is_wanted),
        )
        for group, fail_flags, is_wanted in rows
    ]
    assert collect_sorted_rows(audit_df) == reference_audit(reference_rows, letters)


def test_audit_rejects_invalid_filter_ids_and_counts(spark):
    for fail_conditions in (
        {},
        {"long": F.lit(True)},
        dict.fromkeys("ABCDEFGHI", F.lit(True)),
    ):
        with pytest.raises(ValueError, match="single letter"):
            audit_filters(spark.range(1), fail_conditions, F.lit("all"))


def test_flags_duplicates_except_rows_with_smallest_id(spark):
    rows = [
        (5, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, None),
        (4, ""),
        (None, "b"),
        (6, "A"),
    ]
    flagged_df = flag_exact_duplicates(
        make_documents_df(spark, rows),
        "doc_id",
        "text",
        "doc_key",
        F.lit(0).alias("is_later_copy"),
    )
    assert flagged_df.columns == [
        "doc_id",
        "text",
        "doc_key",
        "is_later_copy",
    ] and flagged_df.count() == len(rows)
    assert collect_sorted_rows(
        flagged_df.filter("is_later_copy"), "doc_id", "text"
    ) == [(4, ""), (5, "a"), (None, "a")]


def write_tables(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    make_documents_df(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_filter_interactions_handles_edge_cases_and_threshold_boundaries(
    spark, tmp_path
):
    boundary_texts = [
        make_random_text(199, 1, 10**9),
        make_random_text(200, 2, 10**9),
        "a a",
        "a a a",
        "AAA" + "😀" * 97,
        "AAA" + "😀" * 96,
        "a|b",
    ]
    docs = make_edge_case_documents() + list(
        enumerate(boundary_texts + boundary_texts[:2], start=20)
    )
    rows = [(*row, ["en", None, "", "é"][i % 4]) for i, row in enumerate(docs)]
    labels = [
        (1, 1, 1),
        (6, 1, None),
        (6, 0, 0),
        (None, 1, 1),
        (21, 1, 0),
        (28, None, 1),
        (99, 1, 1),
    ]

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        earlier_texts = [
            other_text or ""
            for other_id, other_text in docs
            if other_id is not None and (doc_id is None or other_id < doc_id)
        ]
        fail_flags = (
            len(split_words(text)) < 200,
            100 * len(set(split_words(text))) < 50 * len(split_words(text)),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text),
            text in earlier_texts,
        )
        return {filter_id for filter_id, failed in zip("ABCDE", fail_flags) if failed}

    reference_rows = [
        (
            lang or "",
            get_failed_filters(doc_id, text or ""),
            doc_id in (1, 6, 21),
            doc_id in (1, 28),
        )
        for doc_id, text, lang in rows
    ]
    audit_df = queries.filter_interactions(
        spark, write_tables(spark, tmp_path, rows, labels)
    )
    assert collect_sorted_rows(audit_df) == reference_audit(reference_rows, "ABCDE")


def test_filter_interactions_returns_no_rows_for_empty_input(spark, tmp_path):
    assert (
        queries.filter_interactions(
            spark, write_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_filter_interactions_matches_sql_spec(spark, sample_feeds):
    audit_df = queries.filter_interactions(spark, sample_feeds)
    with duckdb.connect() as conn:
        for table_name in ("documents", "labels"):
            conn.read_parquet(f"{sample_feeds}/{table_name}.parquet").create_view(
                table_name
            )
        cursor = conn.execute(load_sql_spec("filter_interactions"))
        assert audit_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(audit_df.collect(), cursor.fetchall())


def test_cheapest_order_matches_brute_force_search(spark):
    rng = random.Random(3)
    costs = {"A": 8, "B": 1.5, "C": 1.5}
    rows = [
        (rng.choice("xy"), "".join(rng.sample("ABCD", rng.randrange(3))))
        for _ in range(60)
    ] + [("clean", "")]
    fail_conditions = {
        filter_id: F.col("fails").contains(filter_id) for filter_id in "ABCD"
    }
    audit_df = audit_filters(
        create_small_df(spark, rows, "part string, fails string"),
        fail_conditions,
        F.col("part"),
    )

    def compute_order_cost(group: str, order: tuple[str, ...]) -> float:
        remaining, cost = [
            failed_filters for row_group, failed_filters in rows if row_group == group
        ], 0.0
        for filter_id in order:
            remaining, cost = [
                failed_filters
                for failed_filters in remaining
                if filter_id not in failed_filters
            ], cost + costs.get(filter_id, 0) * len(remaining)
        return cost

    expected = []
    for group in ("clean", "x", "y"):
        ranked_orders = sorted(
            (compute_order_cost(group, order), "".join(order))
            for order in permutations("ABCD")
        )
        expected.append(
            (group, ranked_orders[0][1], ranked_orders[0][0], ranked_orders[-1][0])
        )
    assert collect_sorted_rows(find_cheapest_orders(audit_df, costs)) == expected
    assert find_cheapest_orders(audit_df.limit(0), costs).isEmpty()
