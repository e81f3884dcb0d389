"""The alias audit flags every entry that makes team name canonicalization non-idempotent."""

import random

from matchloom.models.teams import canonicalize_teams
from matchloom.operators.chains import resolve_chains
from matchloom.quality.alias_chains import audit_aliases
from matchloom.session import create_small_df
from matchloom.sources.schemas import FEED_SCHEMAS
from tests.support import collect_sorted_rows


def follow_alias_chain(alias_map: dict, node: int) -> tuple:
    for hops in range(len(alias_map) + 1):
        if alias_map.get(node, node) == node:
            return node, hops
        node = alias_map[node]
    return None, None


def test_long_chains_and_cycles_match_reference_traversal(spark):
    rng = random.Random(4)
    alias_map = {node: rng.randrange(220) for node in range(200)} | {
        node: node + 1 for node in range(1000, 1300)
    }
    for start, cycle_length in ((2000, 1), (3000, 2), (4000, 3), (5000, 64)):
        alias_map |= {
            start + step: start + (step + 1) % cycle_length
            for step in range(cycle_length)
        }
        alias_map |= {start - step: start - step + 1 for step in range(1, 6)}
    resolved_df = resolve_chains(
        create_small_df(spark, alias_map.items(), "source int, target int").coalesce(2)
    )
    assert collect_sorted_rows(resolved_df) == sorted(
        (node, *follow_alias_chain(alias_map, node)) for node in alias_map
    )
    assert (
        resolve_chains(create_small_df(spark, [], "source int, target int")).collect()
        == []
    )


def test_audit_assigns_each_status_and_valid_aliases_are_idempotent(spark):
    expected = [
        ("Elm ", "elm", "elm", 1, 0, "unclean"),
        ("ash united", "ash", "ash", 1, 7, "ok"),
        ("birch", "birch", "birch", 0, 1, "ok"),
        ("fc birch", "birch", "birch", 1, 0, "unused"),
        ("fc fir", "Fír", "Fír", 1, 0, "unclean"),
        ("oak", "yew", None, None, 2, "cycle"),
        ("old ash", "ash united", "ash", 2, 0, "chain"),
        ("old oak", "oak", None, None, 0, "cycle"),
        ("yew", "oak", None, None, 0, "cycle"),
    ]
    aliases_df = create_small_df(
        spark, [row[:2] for row in expected], FEED_SCHEMAS["team_aliases"]
    )
    raw_name_counts = [
        ("Ash United", 3),
        (" ÁSH UNITED", 4),
        ("Birch", 1),
        ("Oak", 2),
        ("Elm ", 5),
    ]
    audit_df = audit_aliases(
        aliases_df,
        create_small_df(spark, raw_name_counts, "raw_name string, occurrences bigint"),
    )
    assert collect_sorted_rows(audit_df) == expected

    def is_idempotent(entries_df) -> bool:
        canonical_df = canonicalize_teams(
            aliases_df.selectExpr("alias_name AS name", "alias_name AS team"),
            entries_df,
            "team",
        )
        return collect_sorted_rows(canonical_df) == collect_sorted_rows(
            canonicalize_teams(canonical_df, entries_df, "team")
        )

    valid_aliases_df = create_small_df(
        spark,
        [row[:2] for row in expected if row[-1] in ("ok", "unused")],
        aliases_df.schema,
    )
    assert is_idempotent(valid_aliases_df) and not is_idempotent(aliases_df)
