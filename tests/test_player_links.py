"""Test fuzzy player name matching against a brute-force all-pairs comparison. All names are fictional."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from matchloom.functions.names import ALPHABETS, latin_name
from matchloom.models import queries
from matchloom.models.player_links import fuzzy_player_links, name_link_rates
from matchloom.operators.edit_distance import (
    SMALL_GROUP_SIZE,
    find_candidate_pairs,
    edit_distance_join,
)
from matchloom.operators.joins import many_to_many_join
from matchloom.session import materialize, create_small_df
from matchloom.sources.feeds import read_feeds
from tests.support import collect_sorted_rows, table


def distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance if it is at most `limit`, otherwise some value above `limit`."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not limit:
        return len(left) + len(right)
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(distance(*pair, limit - 1) for pair in suffix_pairs)


def make_texts_df(spark, rows):
    return create_small_df(spark, rows, "kind int, text string")


@pytest.mark.parametrize(
    "max_distance, short_text", [(0, 32), (1, 32), (2, 32), (2, 0), (3, 0)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, short_text):
    rng = random.Random(max_distance)
    letters = "aabcé語😀 \n"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(letters)])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(letters, k=length)) for length in (*range(38), 300)
    ] + ["a" * 33, "ab" * 20]
    left, right = (
        [(rng.randrange(2), add_typos(text)) for text in originals * 5]
        for _ in range(2)
    )
    pairs = {
        (left_kind, left_text, right_text)
        for (left_kind, left_text), (right_kind, right_text) in product(left, right)
        if left_kind == right_kind
    }
    expected = sorted(
        (*pair, edits)
        for pair in pairs
        if (edits := distance(*pair[1:], max_distance)) <= max_distance
    )
    input_dfs = (
        make_texts_df(spark, [*rows, (0, None), (None, "a")]) for rows in (left, right)
    )
    assert (
        collect_sorted_rows(
            edit_distance_join(*input_dfs, ["kind"], max_distance, short_text)
        )
        == expected
    )


def test_edit_distance_join_handles_mix_of_small_and_large_groups(spark):
    words = random.Random(2).sample(
        ["".join(letters) for letters in product("abcd", repeat=5)],
        SMALL_GROUP_SIZE + 1,
    )
    groups = {0: words[:1], 1: words[:-1], 2: words}
    names_df = make_texts_df(
        spark,
        [(kind, word) for kind, group_words in groups.items() for word in group_words],
    )
    pairs = [
        (kind, *pair)
        for kind, group_words in groups.items()
        for pair in product(group_words, group_words)
    ]
    expected = sorted(
        (*pair, edits) for pair in pairs if (edits := distance(*pair[1:], 2)) <= 2
    )
    assert (
        collect_sorted_rows(edit_distance_join(names_df, names_df, ["kind"], 2))
        == expected
    )
    candidate_counts = dict(
        find_candidate_pairs(names_df, names_df, ["kind"], 2)
        .distinct()
        .groupBy("kind")
        .count()
        .collect()
    )
    assert candidate_counts[2] < candidate_counts[1] == SMALL_GROUP_SIZE**2


def test_candidate_count_is_bounded_for_repeated_syllables_and_long_common_prefix(
    spark,
):
    rng = random.Random(1)
    syllables = ["dal", "ino", "kel", "urg", "esse", "bry"]
    short_names = [f"dalino {''.join(parts)}" for parts in product(syllables, repeat=4)]
    long_names = [
        "keeper of the harbour, the foundry and "
        + "".join(rng.choices("fghjmpqvwxz", k=14))
        for _ in range(1000)
    ]
    names_df = make_texts_df(spark, [(0, name) for name in short_names + long_names])
    assert find_candidate_pairs(
        names_df, names_df, ["kind"], 2
    ).distinct().count() < 5 * len(short_names + long_names)


def test_many_to_many_join_salts_key_skewed_on_both_sides(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = many_to_many_join(df, df.toDF("other", "key"), ["key"], rows_per_salt=5)
    pairs = joined_df.select("id", "other", F.spark_partition_id()).collect()
    assert len(pairs) == len({pair[:2] for pair in pairs}) == 300 * 300 + 600
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 3
    )


def test_latin_name_transliterates_full_russian_alphabet(spark):
    names = {
        "АБВГДЕЁЖЗИЙКЛМНОП рстуфхцчшщъыьэюя": "abvgdeiozhziiklmnop rstufkhtschshshch'y'eiuia",
        " Далеуx Ø’Nealß\t": "daleux o'nealss",
        "Σοφια 李": "σοφια 李",
    }
    assert (
        dict(
            create_small_df(spark, zip(names), "name string")
            .select("name", latin_name("name"))
            .collect()
        )
        == names
    )


def test_links_names_in_additional_alphabets_when_enabled(spark):
    names = {
        "Nikos Psaros": "ΝΊΚΟΣ Ψαρός",
        "Đorđe Ljubić": "Ђорђе Љубић",
        "Ievgen Gava": "Євген Ґава",
    }
    lineups_df = table(spark, "lineup_feed", [{"player": name} for name in names])
    players_df = table(
        spark, "player_feed", [{"player": name} for name in names.values()]
    )
    links = collect_sorted_rows(
        fuzzy_player_links(lineups_df, players_df, ALPHABETS),
        "lineup_player",
        "feed_player",
        "edit_distance",
    )
    assert links == sorted((*pair, 0) for pair in names.items())


def test_links_transliterated_abbreviated_and_misspelled_names(spark):
    feed_names = [
        "Юрий Жуков",
        "Al Oak",
        "AL OAK ",
        "Al Oak",
        "Ann Oak",
        "Bo Elm",
        "Zed",
        "Li",
        " ",
        None,
    ]
    expected = {
        "Iurii Zhukóv": (1, "Юрий Жуков", 0),
        "I. Zhukow": (1, "Юрий Жуков", 1),
        "I. Shukow": (0, None, None),
        "Al Oak": (3, "AL OAK ", 0),
        "A. Oak": (3, "AL OAK ", 0),
        "An Oak": (3, "AL OAK ", 1),
        "Bo Elm": (1, "Bo Elm", 0),
        "ob elm": (1, "Bo Elm", 2),
        "Z.": (2, "Zed", 0),
        "": (0, None, None),
    }
    lineups = [{"player": name} for name in [*expected, "Al Oak", None]] + [
        {"player": "Bo Elm", "season": "2022"}
    ]
    players = [{"player": name} for name in feed_names] + [
        {"player": "Bo Elm", "season": "2021"}
    ]
    lineups = [*lineups, {"player": "Bo", "season": "2020"}]
    players = [*players, {"season": "2020"}]
    links_df = materialize(
        fuzzy_player_links(
            table(spark, "lineup_feed", lineups), table(spark, "player_feed", players)
        )
    )
    actual = collect_sorted_rows(
        links_df,
        "season",
        "lineup_player",
        "candidates",
        "feed_player",
        "edit_distance",
    )
    assert actual == [
        ("2020", "Bo", 0, None, None),
        *(("2023", name, *expected[name]) for name in sorted(expected)),
    ]
    assert collect_sorted_rows(name_link_rates(links_df))[-1] == (
        "north",
        "2023",
        10,
        8,
        1,
        4,
        3,
        1,
        80.0,
    )


def test_fuzzy_player_links_match_brute_force_on_sample_feeds(spark, sample_feeds):
    lineup_names = defaultdict(dict)
    feed_names = defaultdict(dict)
    for names_by_key, feed_df in zip(
        (lineup_names, feed_names),
        read_feeds(spark, sample_feeds, "lineup_feed", "player_feed"),
    ):
        for *key, name, normalized in (
            feed_df.select("league", "season", "player", latin_name("player"))
            .dropna()
            .collect()
        ):
            names_by_key[tuple(key)][name] = normalized

    def reference_link(key: tuple, normalized: str) -> tuple:
        limit, candidates = 2, {
            name: candidate
            for name, candidate in feed_names[key].items()
            if candidate and normalized
        }
        if normalized[1:2] == ".":
            limit, candidates = 1, {
                name: f"{candidate[0]}.{''.join(candidate.partition(' ')[1:])}"
                for name, candidate in candidates.items()
            }
        close_matches = [
            (edits, name)
            for name, candidate in candidates.items()
            if (edits := distance(normalized, candidate, limit)) <= limit
        ]
        return len(close_matches), *min(close_matches, default=(None, None))[::-1]

    shared_keys = lineup_names.keys() & feed_names.keys()
    expected = sorted(
        (*key, name, normalized, *reference_link(key, normalized))
        for key in shared_keys
        for name, normalized in lineup_names[key].items()
    )
    assert (
        collect_sorted_rows(queries.fuzzy_player_links(spark, sample_feeds)) == expected
    )
