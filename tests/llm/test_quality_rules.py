"""Text statistics match a pure-Python reference, and learned rules separate low-quality from clean documents."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from matchloom.llm import queries
from matchloom.llm.quality_rules import Rule, Threshold, apply_rules, learn_rules
from matchloom.llm.text_statistics import STATISTICS, with_statistics
from matchloom.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    get_physical_plan,
    make_random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def reference_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_statistics_df(spark, rows):
    defaults = dict.fromkeys(STATISTICS, 10) | {"n_words": 1000, "word_chars": 1000}
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    return create_small_df(
        spark,
        [(doc_id, *(defaults | row).values()) for doc_id, row in enumerate(rows)],
        schema,
    )


def test_edge_case_rows_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx \nx\r\nx",
        "<b>#1 & $2%|*</b>",
        "ab c d a bc d",
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(texts, 50),
        (60, f"{make_random_text(9000, 1)} " * 2),
    ]
    result_df = apply_rules(with_statistics(make_documents_df(spark, rows)), [])
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sort_rows(
        reference_base_statistics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_first_matching_rule_sets_rejection_reason(spark):
    rules = [
        Rule(
            (
                Threshold("symbols_per_word", True, 0.5),
                Threshold("digit_share", False, 0.1),
            )
        ),
        Rule((Threshold("capital_share", True, 0.3),)),
    ]
    cases = [
        ({"n_words": 49, "n_symbols": 49}, "n_words < 50"),
        ({"n_words": 50}, None),
        ({"n_repeat_words": 500}, None),
        ({"n_repeat_words": 501}, "repeated_word_share > 0.5"),
        (
            {"n_symbols": 500, "n_capitals": 900},
            "symbols_per_word >= 0.5 and digit_share < 0.1",
        ),
        ({"n_symbols": 500, "n_digits": 100}, None),
        ({"n_symbols": 499, "n_capitals": 300}, "capital_share >= 0.3"),
    ]
    result_df = apply_rules(make_statistics_df(spark, [row for row, _ in cases]), rules)
    expected = [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by", "kept") == expected


def test_recovers_known_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    symbols, digits, capitals, punctuation = counts = rng.integers(0, 1000, (4, 6000))
    is_bad = (symbols > 600) & (digits < 400) | (capitals > 900)
    labels = enumerate(
        (is_bad == (rng.random(6000) < 0.02)).astype(int)[:4000].tolist()
    )
    columns = ("n_symbols", "n_digits", "n_capitals", "n_punctuation")
    statistics_df = make_statistics_df(
        spark, [dict(zip(columns, row)) for row in counts.T.tolist()]
    )

    rules = learn_rules(statistics_df, create_small_df(spark, labels, LABEL_SCHEMA))
    rule_features = [
        {threshold.feature for threshold in rule.thresholds} for rule in rules[:2]
    ]
    assert any(
        features >= {"symbols_per_word", "digit_share"} for features in rule_features
    )
    for rule in rules:
        assert len(
            {(threshold.feature, threshold.at_least) for threshold in rule.thresholds}
        ) == len(rule.thresholds)
    kept = np.array(
        [
            kept
            for _, kept in collect_sorted_rows(
                apply_rules(statistics_df, rules), "doc_id", "kept"
            )
        ]
    )
    assert np.mean(kept[4000:] != is_bad[4000:]) > 0.97


def test_rule_count_and_rule_length_are_unbounded(spark):
    alternating_cases = [
        ({"n_symbols": round(30 * 1.4**step)}, step % 2) for step in range(27)
    ]
    columns = ("n_digits", "n_capitals", "n_punctuation", "n_repeat_words")
    conjunction_cases = [
        (dict(zip(columns, values)), int(min(values) < 400))
        for values in product((10, 400), repeat=4)
    ]
    cases = [
        (row | {"n_dup_lines": copy}, label)
        for row, label in alternating_cases + conjunction_cases
        for copy in range(12)
    ]
    statistics_df = make_statistics_df(
        spark, [row | {"n_lines": 10**9} for row, _ in cases]
    ).coalesce(1)
    rules = learn_rules(
        statistics_df,
        create_small_df(spark, enumerate(label for _, label in cases), LABEL_SCHEMA),
    )
    assert len(rules) > 12 and max(len(rule.thresholds) for rule in rules) > 3
    assert collect_sorted_rows(
        apply_rules(statistics_df, rules), "doc_id", "kept"
    ) == list(enumerate(label for _, label in cases))


def test_first_threshold_matches_exhaustive_split_search(spark):
    bad_docs_by_symbol_count = {20: 0, 40: 1, 80: 0, 160: 2, 320: 29, 640: 30, 1280: 28}
    cases = [
        (count, copy, copy >= n_bad)
        for count, n_bad in bad_docs_by_symbol_count.items()
        for copy in range(30)
    ]

    def compute_gain(min_symbols: int) -> float:
        covered = [not is_good for count, _, is_good in cases if count >= min_symbols]
        return sum(covered) * np.log(
            np.mean(covered) / np.mean([not is_good for *_, is_good in cases])
        )

    best_split = max(bad_docs_by_symbol_count, key=compute_gain)
    rows = [
        {"n_symbols": count, "n_dup_lines": copy, "n_lines": 10**9}
        for count, copy, _ in cases
    ]
    labels_df = create_small_df(
        spark, enumerate(int(is_good) for *_, is_good in cases), LABEL_SCHEMA
    )
    [[threshold]] = [
        rule.thresholds
        for rule in learn_rules(make_statistics_df(spark, rows), labels_df)
    ]
    assert (threshold.feature, threshold.at_least) == ("symbols_per_word", True)
    assert best_split / 2 < 1000 * threshold.value < best_split


@pytest.mark.parametrize(
    "labels",
    [[], [(0, None), (None, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, 1), (3, 1)]],
)
def test_learns_no_rules_without_valid_low_quality_labels(spark, labels):
    statistics_df = make_statistics_df(spark, [{"n_symbols": 900}] * 3 + [{}])
    assert (
        learn_rules(statistics_df, create_small_df(spark, labels, LABEL_SCHEMA)) == []
    )


def test_handles_empty_input(spark):
    statistics_df = with_statistics(make_documents_df(spark, []))
    assert (
        apply_rules(
            statistics_df,
            learn_rules(statistics_df, create_small_df(spark, [(1, 0)], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, tiny_feeds):
    docs_df = queries.read_table(spark, tiny_feeds, "documents")
    plan = get_physical_plan(apply_rules(with_statistics(docs_df), []).filter("kept"))
    assert plan.count("zip_with") == 1 and not re.search("Python|Arrow|Exchange", plan)


def test_query_matches_reference_and_labels_on_sample_data(spark, sample_feeds):
    result_df = queries.rule_verdicts(spark, sample_feeds)
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sort_rows(
        reference_base_statistics(*row)
        for row in read_sample_rows("documents", "doc_id", "text")
    )
    kept_by_id = dict(
        collect_sorted_rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (label, kept_by_id.get(doc_id))
        for doc_id, label in read_sample_rows("labels", "doc_id", "quality")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
