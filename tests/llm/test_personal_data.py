"""Test that strict PII matches agree with Python regexes and that context bootstrapping finds more identifiers.

All addresses, numbers and names in this module are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest

from matchloom.llm import queries
from matchloom.llm.personal_data import (
    CUE_PATTERNS,
    PII_KINDS,
    BootstrapConfig,
    find_personal_data,
    redact,
)
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def is_ip(match):
    return all(float(octet) <= 255 for octet in match.split("."))


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_strict_spans(spark, rows):
    """Return each row's strict spans. With zero bootstrap passes, learned values must match strictly elsewhere."""
    results = find_personal_data(
        make_documents_df(spark, rows), BootstrapConfig(passes=0)
    ).collect()
    values = {
        (span.learned, row.text[span.start : span.end])
        for row in results
        for span in row.personal_spans
    }
    assert all((False, value) in values for _, value in values)
    return sort_rows(
        (row.doc_id, row.text, [s[:3] for s in row.personal_spans if not s.learned])
        for row in results
    )


def test_strict_spans_match_reference_on_edge_cases_and_random_texts(spark):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "😀",
        "é",
        "1.2.3.4",
        "256",
        "007",
        "+49",
        "(30)",
        "5",
        CARD_NUMBER,
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(random_texts, 100),
        *[(None, f"x@y.z {CARD_NUMBER}")] * 3,
        (None, "😀 10.0.0.255.1"),
    ]
    assert find_strict_spans(spark, rows) == sort_rows(
        (*row, reference_spans(row[1])) for row in rows
    )


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    long_texts = [
        "7" * 300_000,
        "1 " * 150_000 + "1a",
        "a" * 300_000 + "@",
        "1." * 2 + "9" * 300_000,
        "+1" + "(" * 300_000,
    ]
    rows = [
        *enumerate(long_texts),
        (5, "a@b" + ".c" * 150_000),
        (6, "é a@b.co " * 20_000),
    ]
    assert [len(spans) for *_, spans in find_strict_spans(spark, rows)] == [
        0,
        0,
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_learned_values_bootstrap_new_contexts(spark):
    texts = [
        *(f"please call +1 202 555 01{n:02}" for n in range(60)),
        *(f"please call 555-01{n:02}" for n in range(12)),
        *(f"our hotline 555-01{n:02}" for n in range(12)),
        "our hotline (030) 5550199",
        *(f"number user{n}@example.com" for n in range(10)),
        *(f"number 192.0.2.{n}" for n in range(10)),
        "number 20240101",
        *["invoice for same@example.com"] * 50,
        "invoice for A-123456",
    ]
    docs = make_documents_df(spark, enumerate(texts))

    def collect_learned(passes):
        results = find_personal_data(docs, BootstrapConfig(passes=passes)).collect()
        return {
            (s.kind, row.text[s.start : s.end])
            for row in results
            for s in row.personal_spans
            if s.learned
        }

    first_pass_values = {("phone", f"555-01{n:02}") for n in range(12)}
    assert collect_learned(passes=1) == first_pass_values
    assert collect_learned(passes=3) == first_pass_values | {("phone", "(030) 5550199")}


def test_common_term_seen_in_trusted_context_is_not_redacted(spark):
    term_texts = [
        f"{make_random_text(3, seed)} UTF-16 {make_random_text(3, seed + 100)}"
        for seed in range(40)
    ] + ["please call UTF-16"]
    phone_texts = [
        f"{make_random_text(3, seed)} call 555-0199 {make_random_text(3, seed + 200)}"
        for seed in range(40)
    ] + ["or 555-0199"]
    seed_texts = [f"please call +1 202 555 01{n:02}" for n in range(20)]
    actual = collect_sorted_rows(
        redact(
            make_documents_df(
                spark, enumerate([*term_texts, *phone_texts, *seed_texts])
            )
        ),
        "doc_id",
        "text",
    )
    expected = [
        *term_texts,
        *(text.replace("555-0199", "[PHONE]") for text in phone_texts),
    ]
    assert actual[: len(expected)] == list(enumerate(expected))


def find_learned_values(spark, texts, config=BootstrapConfig()):
    results = find_personal_data(
        make_documents_df(spark, enumerate(texts)).coalesce(2), config
    ).collect()
    spans = [
        (row.text, span)
        for row in results
        for span in row.personal_spans
        if span.learned
    ]
    return {
        text[span.start : span.end]: (span.kind, span.confidence)
        for text, span in spans
    }


def test_confidence_propagation_converges_or_logs_early_stop(spark, caplog):
    numbers = [[f"+1 202 555 0{n:03}" for n in range(300)]]
    numbers += [
        [f"555-{step}{n:03}" for n in range(size)]
        for step, size in enumerate((100, 30, 10, 1))
    ]
    cue_words = ("call", "dial", "ring", "phone")
    texts = [
        f"{cue} {number}"
        for step, cue in enumerate(cue_words)
        for number in numbers[step] + numbers[step + 1]
    ]
    expected, confidence = {}, 1.0
    for known, new in zip(numbers, numbers[1:]):
        confidence *= len(known) / (len(known) + 0.01 * len(new) + 1)
        expected |= dict.fromkeys(new, ("phone", pytest.approx(confidence)))

    assert (
        find_learned_values(spark, texts, BootstrapConfig(unknown_weight=0.01))
        == expected
    )
    assert "may find more" not in caplog.text
    assert set(
        find_learned_values(
            spark, texts, BootstrapConfig(passes=1, unknown_weight=0.01)
        )
    ) == set(numbers[1])
    assert "ended after 1 passes and may find more" in caplog.text


def test_detects_injected_identifiers_without_false_positives(spark):
    keys = [sha256(bytes(n)).hexdigest()[:24] for n in range(21)]
    expected = dict.fromkeys(keys, "secret") | {
        "hunter22": "secret",
        "admin@localhost": "email",
        "555 0142": "phone",
    }
    expected |= {"2001:db8::7": "ip", "B-204816": "badge"}
    texts = [
        *(f"write to user{n}@example.com" for n in range(12)),
        *(f"sent from 192.0.2.{n}" for n in range(12)),
        *(f"tel: +1 202 555 01{n:02}" for n in range(12)),
        *(f"{make_random_text(1, n)} at +1 202 555 02{n:02}" for n in range(12)),
        *(f"{make_random_text(3, n)} at {make_random_text(3, -n)}" for n in range(100)),
        *(f'token = "{key}" keep private' for key in keys[:10]),
        *(f"Password={key} never share" for key in keys[10:20]),
        f"use {keys[20]} never share",
        "write to admin@localhost, sent from 2001:db8::7, tel: 555 0142, passwd: hunter22, badge B-204816",
        "so hunter22 it is",
        "we upgraded to Python3.12 today",
        "Python3.12 is fast",
        "write to Python3.12, sent from iPhone15, tel: A-123456, stands at 20240101, see UTF-16 never share",
    ]
    actual = find_learned_values(
        spark, texts, BootstrapConfig(cues=CUE_PATTERNS | {"badge": "badge "})
    )
    assert {value: kind for value, (kind, _) in actual.items()} == expected


def test_redaction_replaces_only_detected_spans(spark):
    filler = "😀é\n" * 700
    expected_by_text = {
        None: None,
        "": "",
        "version 2.0 of 4111 1111 1111 1112": "version 2.0 of 4111 1111 1111 1112",
        "a@example.com": "[EMAIL]",
        "root@192.0.2.1 and +1 192.0.2.10 77.": "[EMAIL] and [PHONE].",
        f"{filler}{CARD_NUMBER}{filler}192.0.2.7, b@example.org{filler}": f"{filler}[CARD]{filler}[IP], [EMAIL]{filler}",
        "x" * 1014 + " 192.0.2.1": "x" * 1014 + " [IP]",
    }
    redacted_df = redact(
        make_documents_df(spark, [(1, text) for text in expected_by_text] * 2)
    )
    assert redacted_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert collect_sorted_rows(redacted_df, "text", "cuts") == sort_rows(
        [(text, "cuts") for text in expected_by_text.values()] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        redact(make_documents_df(spark, [])).collect()
        == find_personal_data(make_documents_df(spark, [])).collect()
        == []
    )


def test_personal_data_spans_query_on_sample_data(spark, sample_feeds):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_feeds).collect()
    }
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in reference_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_KINDS]
        assert actual[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[doc_id].spans.split(","))
        assert re.search("[0-9@]", text) or not actual[doc_id].spans
        secret_spans = {
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?:password=|token = ")(\w+)', text)
        }
        assert set(actual[doc_id].spans.split(",")) - {""} == set(spans) | secret_spans
