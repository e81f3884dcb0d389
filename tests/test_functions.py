"""Tests for column functions against hand-calculated expected values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from matchloom.functions import dates, id_sets, names, numbers, pitch
from matchloom.session import create_small_df
from tests.support import match, table


def evaluate(spark, data_type: str, values, expression) -> list:
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_fold_name(spark):
    expected = {
        "Alavés": "alaves",
        "Alavés": "alaves",
        "\t CÁDIZ \n": "cadiz",
        "\tPlain FC ": "plain fc",
        "Straße Æ Œ Ø Đ Ł Þ ı": "strasse ae oe o d l th i",
        "İzmir Ǿ Ǽ Việt": "izmir o ae viet",
        "Port–Vale’s “Best” ": 'port-vale\'s "best"',
        " Wide　": "wide",
        "1. FC  Köln & Co": "1. fc  koln & co",
        "Новый Город": "новый город",
        "É" * 500: "e" * 500,
        " ": "",
        None: None,
    }
    folded = evaluate(spark, "string", expected, names.fold_name("value"))
    assert folded == list(expected.values())
    assert evaluate(spark, "string", folded, names.fold_name("value")) == folded


def test_player_key_keeps_accents_and_inner_spaces(spark):
    expected = {" José  Ñu\t": "josé  ñu", "ИВАН ": "иван", "\tAl ": "al", None: None}
    assert evaluate(spark, "string", expected, names.player_key("value")) == list(
        expected.values()
    )


def test_lenient_integer(spark):
    expected = {
        "67": 67,
        " 67 ": 67,
        "67.0": 67,
        "2.5": 2,
        "-2.9": -2,
        "+3": 3,
        ".5": 0,
        "5.": 5,
        "007": 7,
    }
    expected |= {
        "1e2": 100,
        " 1.55E+1 ": 15,
        "-25e-1": -2,
        "1e-400": 0,
        "0.99999999999999999999999": 0,
    }
    expected |= {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9007199254740993e0": 2**53 + 1,
    }
    expected |= {
        "9.99999999999999999999e0": 9,
        ".99999999999999999999": 0,
        "0e99": 0,
        "-0.0E999999999999": 0,
    }
    expected |= {
        "-99999999999999999999999e-22": -9,
        "1e-999999999999": 0,
        "922337203685477580.79999e1": 2**63 - 1,
    }
    non_numeric = [
        "start",
        "90+3",
        "NaN",
        "Infinity",
        "",
        " ",
        ".",
        "1d",
        "0x1F",
        "1 2",
        "7\n",
        "٣",
        None,
    ]
    expected |= dict.fromkeys(
        [*non_numeric, "9223372036854775808", "1e19", "1e999999999999"]
    )
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, "string", expected, numbers.lenient_integer("value")),
            )
        )
        == expected
    )


def test_finite(spark):
    values = [1.5, -2.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "double", values, numbers.finite("value")) == [
        1.5,
        -2.0,
        None,
        None,
        None,
        None,
    ]


def test_rounding_ties_use_the_decimal_value(spark):
    values = [1.005, -1.005, 0.125, 0.135, 1.0049, (0.11 + 0.12) / 2, 0.3 - 0.175]
    half_up = evaluate(spark, "double", values, numbers.round_half_up("value", 2))
    half_even = evaluate(spark, "double", values, numbers.round_half_even("value", 2))
    assert half_up == [1.01, -1.01, 0.13, 0.14, 1.0, 0.12, 0.13]
    assert half_even == [1.0, -1.0, 0.12, 0.14, 1.0, 0.12, 0.12]


def test_exact_aggregates_have_no_floating_point_error(spark):
    df = create_small_df(
        spark, [(0.1, 1.001), (0.2, 1.002), (0.3, None)], "a double, b double"
    )
    totals_df = df.agg(
        numbers.exact_sum("a"),
        numbers.exact_mean("b"),
        numbers.exact_mean_difference("b", "a"),
    )
    assert tuple(totals_df.first()) == (0.6, 1.0015, 0.8015)
    assert df.filter("false").agg(numbers.exact_mean("a")).first()[0] is None


def test_try_parse_date(spark):
    values = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29x",
        "0000-01-01",
        "TBD",
        None,
    ]
    assert evaluate(spark, "string", values, dates.try_parse_date(F.col("value"))) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_kickoff_day_ignores_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    feed_df = table(spark, "match_feed", [match("2023-08-12", "Ash", "Birch")])
    assert feed_df.select(dates.kickoff_day()).first()[0] == "2023-08-12"


@pytest.mark.parametrize(
    ("event_type", "end", "progressive"),
    [
        ("Carry", [9.11, 0.0], True),
        ("Carry", [1.0, 20.0], True),
        ("Carry", [9.1, 0.0], False),
        ("Carry", [0.0, 20.0], False),
        ("Carry", [20.0], False),
        ("Carry", [20.0, None], False),
        ("Carry", [math.nan, 0.0], False),
        ("Carry", [math.inf, 0.0], False),
        ("Carry", None, False),
        ("carry", [20.0, 0.0], False),
        (None, [20.0, 0.0], False),
    ],
)
def test_progressive_carry(spark, event_type, end, progressive):
    event = {
        "event_type": event_type,
        "start_location": [0.0, 0.0],
        "carry_end_location": end,
    }
    assert (
        table(spark, "event_feed", [event])
        .select(pitch.is_progressive_carry())
        .first()[0]
        is progressive
    )


def test_id_bitmasks_count_distinct_ids(spark):
    ids = [0, 0, 1, 63, 63, 64, 127, -1, -64, -65, 2**63 - 1, -(2**63), 2**63 - 1]
    df = create_small_df(spark, [(value,) for value in ids], "id bigint")
    masks_df = df.groupBy(id_sets.id_block("id")).agg(
        id_sets.id_bitmask("id").alias("all"),
        id_sets.id_bitmask("id", F.col("id") < 0).alias("negative"),
    )
    assert tuple(
        masks_df.agg(id_sets.count_ids("all"), id_sets.count_ids("negative")).first()
    ) == (len(set(ids)), 4)
