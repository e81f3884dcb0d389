"""Exact edit-distance similarity join that avoids comparing all pairs.

Each string generates *signatures* such that any two strings within the maximum distance share at least one. An
equi-join on signatures finds candidate pairs, which are then verified by edit distance. There are three kinds:

- Strings in a small group, such as one squad, use only the group key. Such a group has fewer strings to compare
  against than each string has deletion variants.
- Short strings use their deletion variants, up to the maximum distance (Bocek, Hunt and Stiller, 2007). Only
  near-duplicates share a variant. Q-grams are not selective enough here: among millions of names built from the
  same first names and suffixes, even the rarest are common.
- Long strings have too many variants but plenty of rare q-grams. Each edit affects at most q of them, so the
  `q * max_distance + 1` rarest are used (the prefix filter of Xiao, Wang and Lin, 2008).

Signatures that are still skewed are salted across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join, many_to_many_join
from matchloom.operators.ranking import top_k
from matchloom.operators.reshape import repartition_for_fanout, union_all
from matchloom.session import materialize

SHORT_TEXT_LENGTH = 32
SMALL_GROUP_SIZE = 100

_QGRAM_SIZE = 4


def _deletion_variants(deletions: int) -> Column:
    """Return the distinct strings obtained by removing up to `deletions` characters from `text`."""

    def expand(text: Column, start: Column, depth: int) -> Column:
        def delete_at(pos: Column) -> Column:
            variant = F.overlay(text, F.lit(""), pos, F.lit(1))
            return (
                F.transform(F.array(variant), lambda x: expand(x, pos, depth - 1))[0]
                if depth > 1
                else variant
            )

        # Deleting left to right visits each combination of positions once. The position past the end is a no-op.
        variants = F.transform(F.sequence(start, F.length(text) + 1), delete_at)
        return F.flatten(variants) if depth > 1 else variants

    return (
        F.array_distinct(expand(F.col("text"), F.lit(1), deletions))
        if deletions
        else F.array("text")
    )


def _rarest_qgrams(texts: DataFrame, by: Sequence[str], count: int) -> DataFrame:
    """Return, as `part`, each row's `count` q-grams with the lowest document frequency in its group."""
    qgrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{_QGRAM_SIZE}}}))."), 1)
    )
    parts = materialize(texts.withColumn("part", F.explode(qgrams)))
    with_counts = lookup_join(
        parts, parts.groupBy(*by, "part").count(), [*by, "part"], "inner"
    )
    return top_k(with_counts, ["count", "part"], count, by=texts.columns).select(
        *parts.columns
    )


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    max_distance: int,
    short_text_length: int = SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Return pairs of `text` from `left` and `other` from `right` that are equal or share a signature.

    Pairs may be duplicated. Signatures are generated only once for a string present on both sides, and the many
    variants unique to one string are filtered out before the join.
    """
    combined = left.select(*by, "text", F.lit(True).alias("in_left")).union(
        right.select(*by, "text", F.lit(False))
    )
    texts = combined.dropna().groupBy(*by, "text")
    texts = texts.agg(
        F.max("in_left").alias("in_left"), (~F.min("in_left")).alias("in_right")
    )
    sizes = texts.groupBy(*by).agg(
        (F.count("*") <= SMALL_GROUP_SIZE).alias("among_few")
    )
    texts = materialize(lookup_join(texts, sizes, by) if by else texts.crossJoin(sizes))

    def add_signature(parts: DataFrame) -> DataFrame:
        return parts.select(*texts.columns, F.xxhash64(*by, "part").alias("signature"))

    # Above the cutoff, at least one q-gram is unaffected by the edits. Strings just above it get both signature types.
    length = F.length("text")
    cutoff = max(short_text_length, _QGRAM_SIZE * (max_distance + 1))
    large_groups = repartition_for_fanout(texts.filter("NOT among_few"), *by, "text")
    qgrams = add_signature(
        _rarest_qgrams(
            large_groups.filter(length > cutoff), by, _QGRAM_SIZE * max_distance + 1
        )
    )
    variants = large_groups.filter(length <= cutoff + max_distance)
    variants = add_signature(
        variants.withColumn("part", F.explode_outer(_deletion_variants(max_distance)))
    )
    shared = variants.withColumn(
        "texts", F.count("*").over(Window.partitionBy("signature"))
    ).filter("texts > 1")
    small_groups = add_signature(
        texts.filter("among_few").withColumn("part", F.lit(""))
    )
    signatures = materialize(union_all([shared.drop("texts"), qgrams, small_groups]))

    right_side = signatures.filter("in_right").select(
        *by, F.col("text").alias("other"), "signature"
    )
    fuzzy_pairs = many_to_many_join(
        signatures.filter("in_left"), right_side, ["signature", *by]
    ).filter("text <> other")
    exact_pairs = texts.filter("in_left AND in_right").withColumn(
        "other", F.col("text")
    )
    return union_all([fuzzy_pairs, exact_pairs]).select(*by, "text", "other")


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    max_distance: int,
    short_text_length: int = SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Return all pairs of `text` from `left` and `other` from `right` in the same `by` group within `max_distance`.

    `distance` is the Levenshtein distance over code points. Pairs are deduplicated, and nulls never match.
    `short_text_length`, the length up to which deletion variants are used, affects only performance.
    """
    pairs = find_candidate_pairs(left, right, by, max_distance, short_text_length)
    pairs = pairs.withColumn("distance", F.levenshtein("text", "other", max_distance))
    return pairs.filter(F.col("distance") >= 0).distinct()
