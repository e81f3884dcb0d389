"""An exact set-similarity join between a large collection of sets and a few templates, using only built-in expressions.

A set *contains* a template if it has a given fraction of the template's tokens. Tokens are ranked by the number of
input sets they occur in, rarest first, and three filters then prune nearly all comparisons with no false negatives
(Xiao, Wang, Lin and Yu, 2008). If a template requires an overlap of `n` tokens:

- length filter: sets with fewer than `n` tokens are dropped
- prefix filter: the rarest shared token cannot be among the template's last `n - 1`, so only the others are indexed
- positional filter: the set must also have at least `n` tokens from that token onward
"""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.session import create_small_df

# The templates are broadcast, which takes tens of MB at this limit.
MAX_TEMPLATE_TOKENS = 1_000_000


def _rank_tokens_by_frequency(
    set_tokens: DataFrame, vocabulary: Collection[str]
) -> dict[str, int]:
    """Rank tokens by ascending frequency. The counts collected to the driver are bounded by the template vocabulary."""
    token_counts = dict(set_tokens.groupBy("token").count().collect())
    sorted_tokens = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def candidate_pairs(
    sets: DataFrame, templates: Sequence[Sequence[int]], needed: Sequence[int]
) -> DataFrame:
    """Pair each row of `sets` with every `template` that passes all three filters. `ranks` must be sorted ascending."""
    prefix_index = [
        (rank, template_id, min_overlap)
        for template_id, (ranks, min_overlap) in enumerate(zip(templates, needed))
        for rank in ranks[: len(ranks) - min_overlap + 1]
    ]
    prefix_index = create_small_df(
        sets.sparkSession, prefix_index, "rank int, template int, needed int"
    )
    set_size = F.size("ranks")
    min_size = min(needed, default=1)
    prefix = F.posexplode(F.slice("ranks", 1, set_size - min_size + 1)).alias(
        "position", "rank"
    )
    prefix_matches = (
        sets.filter(set_size >= min_size)
        .select("*", prefix)
        .join(F.broadcast(prefix_index), "rank")
    )
    return (
        prefix_matches.filter(set_size - F.col("position") >= F.col("needed"))
        .select(*sets.columns, "template")
        .distinct()
    )


def containment_join(
    set_tokens: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return all (set, template) pairs where the set has at least a `threshold` fraction of the template's distinct tokens.

    Each row of `set_tokens` assigns its `token` to the set identified by its other columns; duplicate rows and null
    tokens have no effect. The result has those id columns, the `template` index and the `containment`. Tokens that
    occur in no template are dropped before any shuffle, so set sizes are bounded by the template vocabulary.
    """
    templates = [set(tokens) for tokens in templates]
    if not 0 < threshold <= 1 or not all(templates):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and every template needs a token"
        )
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"The templates have over {MAX_TEMPLATE_TOKENS} tokens; join them in several calls"
        )
    spark = set_tokens.sparkSession
    vocabulary = set().union(*templates)
    id_columns = [name for name in set_tokens.columns if name != "token"]

    vocabulary_df = create_small_df(
        spark, [(token,) for token in sorted(vocabulary)], "token string"
    )
    set_tokens = checkpoint_and_release_shuffle(
        set_tokens.join(F.broadcast(vocabulary_df), "token", "left_semi")
    )
    ranks = _rank_tokens_by_frequency(set_tokens, vocabulary)
    ranked_tokens = set_tokens.join(
        F.broadcast(create_small_df(spark, ranks.items(), "token string, rank int")),
        "token",
    )
    sets = ranked_tokens.groupBy(*id_columns).agg(
        F.sort_array(F.collect_set("rank")).alias("ranks")
    )

    template_ranks = [sorted(ranks[token] for token in tokens) for tokens in templates]
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(tokens)) for tokens in templates
    ]
    templates_df = create_small_df(
        spark, enumerate(template_ranks), "template int, template_ranks array<int>"
    )
    containment = F.size(F.array_intersect("ranks", "template_ranks")) / F.size(
        "template_ranks"
    )
    pairs = candidate_pairs(sets, template_ranks, min_overlaps).join(
        F.broadcast(templates_df), "template"
    )
    return pairs.select(
        *id_columns, "template", containment.alias("containment")
    ).filter(F.col("containment") >= threshold)
