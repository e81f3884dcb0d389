"""Test license scanning against a brute-force comparison of every block and template. Test texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from matchloom.llm import queries
from matchloom.llm.containment import candidate_pairs, containment_join
from matchloom.llm.license_texts import PHRASES, TEMPLATES
from matchloom.llm.licenses import block_stride, scan_licenses, match_templates
from matchloom.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    get_physical_plan,
    make_random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

MIT_TEMPLATE = next(template for template, label in TEMPLATES.items() if label == "mit")


def tokenize_for_scan(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_scan(text: str | None) -> tuple[int, list[tuple], list[tuple]]:
    words = tokenize_for_scan(text)
    stride = block_stride(TEMPLATES)
    phrase_hits = [
        (i, label)
        for i in range(len(words))
        for phrase, label in PHRASES.items()
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    templates = [
        (set(pairwise(tokenize_for_scan(template))), label)
        for template, label in TEMPLATES.items()
    ]
    template_hits = []
    for start in range(0, len(words), stride):
        block = set(pairwise(words[start : start + 2 * stride + 1]))
        scores = [
            (label, Fraction(len(block & bigrams), len(bigrams)))
            for bigrams, label in templates
        ]
        template_hits += [
            (start, label, float(score))
            for label, score in scores
            if score >= Fraction(4, 5)
        ]
    return len(words), phrase_hits, sorted(template_hits)


@pytest.mark.parametrize("threshold", [0.07, 0.55, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)

    def make_tokens(max_count: int) -> list[str]:
        return [
            str(int(rng.paretovariate(0.5)) % 40)
            for _ in range(rng.randint(1, max_count))
        ]

    token_sets = [make_tokens(60) for _ in range(300)]
    templates = [make_tokens(25) for _ in range(30)] + [["unseen", "1"]]
    rows = [
        (set_id, token)
        for set_id, tokens in enumerate(token_sets)
        for token in [*tokens, None]
    ]
    scores = {
        (set_id, template_id): Fraction(
            len(set(tokens) & set(template_tokens)), len(set(template_tokens))
        )
        for set_id, tokens in enumerate(token_sets)
        for template_id, template_tokens in enumerate(templates)
    }
    expected = [
        (*pair, float(score))
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    ]
    joined_df = containment_join(
        create_small_df(spark, rows, "id int, token string"), templates, threshold
    )
    assert expected and collect_sorted_rows(joined_df) == expected


def test_each_filter_prunes_candidate_pairs(spark):
    sets = {
        "too short": [0, 1],
        "shares no prefix": [2, 3, 4, 5],
        "shares too late": [-2, -1, 1, 2],
        "in": [1, 7, 8],
    }
    sets = create_small_df(spark, sets.items(), "name string, ranks array<int>")
    assert collect_sorted_rows(
        candidate_pairs(sets, [[0, 1, 2, 3], [9]], needed=[3, 1]), "name", "template"
    ) == [("in", 0)]


def test_scan_matches_brute_force_on_edge_cases_and_reworded_texts(spark):
    rng, rows = random.Random(5), make_edge_case_documents()
    for i, template in enumerate(list(TEMPLATES) * 6):
        reworded = " ".join(
            word if rng.random() > 0.06 else "other" for word in template.split()
        )
        rows.append(
            (
                100 + i,
                f"{make_random_text(rng.randrange(200), i)} {reworded}\n{make_random_text(30, -i)}",
            )
        )
    rows += [
        (None, "CC BY cc_by, Apache-License\tMIT\nLICENSE"),
        (7, "gnu general public"),
        (8, "MİT licenſe cc byé"),
    ]
    rows += [(10, f"{make_random_text(30_000, 10)} {MIT_TEMPLATE}")] * 2
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    assert (
        len(set(scanned_df.columns)) == len(scanned_df.columns)
        and "a.b" in scanned_df.columns
    )
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "text", "n_words", "phrase_hits", "template_hits"
    )
    assert actual == sort_rows((*row, *reference_scan(row[1])) for row in rows)
    assert any(0.8 <= hit.containment < 1 for *_, hits in actual for hit in hits)


def test_detects_commented_notice_at_any_offset(spark):
    notice = "\n * ".join(
        MIT_TEMPLATE.upper().replace("PERSON", "NATURAL OR LEGAL PERSON").split(", ")
    )
    rows = [
        (offset, f"{make_random_text(offset, 1)} /* {notice} */")
        for offset in range(2 * block_stride(TEMPLATES) + 2)
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, rows)), "licenses", "license_score"
    )
    assert all(labels == ["mit"] and 0.8 < score < 1 for labels, score in actual)


def test_ignores_notice_with_scrambled_words(spark):
    scrambled = " ".join(sorted(MIT_TEMPLATE.split()))
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(1, scrambled)])),
        "licenses",
        "license_score",
    ) == [([], 0.0)]


def test_supports_custom_phrases_and_templates(spark):
    docs = make_documents_df(
        spark, [(1, "For club staff only. House rules apply"), (2, "MIT License")]
    )
    scanned_df = scan_licenses(
        docs, {"House Rules": "house"}, {"for club staff only": "private"}
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == [
        (1, ["house", "private"]),
        (2, []),
    ]
    assert collect_sorted_rows(
        scan_licenses(docs, templates={}), "doc_id", "licenses"
    ) == [(1, []), (2, ["mit"])]
    with pytest.raises(ValueError, match="needs a token"):
        scan_licenses(docs, templates={"copyleft": "single word"})


def test_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    docs = make_documents_df(spark, [(1, MIT_TEMPLATE)])
    plans = get_physical_plan(match_templates(docs)) + get_physical_plan(
        scan_licenses(docs)
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_license_scan_query_matches_brute_force_on_sample_data(spark, sample_feeds):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        n_words, phrase_hits, template_hits = reference_scan(text)
        starts = [start for start, _ in phrase_hits]
        phrase_labels = {label for _, label in phrase_hits}
        labels = [
            ",".join(sorted(label_set))
            for label_set in (
                phrase_labels,
                phrase_labels | {label for _, label, _ in template_hits},
            )
        ]
        score = max(
            [float(bool(phrase_hits))]
            + [containment for *_, containment in template_hits]
        )
        return (
            doc_id,
            n_words,
            len(phrase_hits),
            min(starts, default=None),
            max(starts, default=None),
            *labels,
            score,
        )

    actual = collect_sorted_rows(queries.license_scan(spark, sample_feeds))
    assert actual == sort_rows(
        build_expected_row(*row)
        for row in read_sample_rows("documents", "doc_id", "text")
    )
    assert {"all-rights-reserved", "cc-by,cc-by-nc", "gpl", ""} <= {
        row[6] for row in actual
    }
