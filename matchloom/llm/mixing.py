"""Mix sources to target weights using weighted fair queueing.

Every source is a queue of its shuffled documents, repeated once per epoch. A document's virtual finish time is its
queue's cumulative token count, divided by the source's target. Sorting all queues by that time interleaves them so
that every prefix of the mix has the target proportions, and the mix ends at the budget. Tokens are words here.

Sources stay in a DataFrame throughout and all running totals are range-partitioned, so this scales to any number of
sources and tolerates skew where one source holds most of the corpus.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    join_on_document_key,
    document_key,
    text_or_empty,
)
from matchloom.llm.steps import checkpoint_and_release_shuffle, with_running_total
from matchloom.operators.joins import lookup_join


def _source_sort_key() -> Column:
    """Return a non-null key for the source that sorts by code point, with the null source last."""
    name = F.col("source").cast("string")
    return F.struct(
        name.isNull().alias("is_null"), F.coalesce(name, F.lit("")).alias("name")
    ).alias("queue")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = docs.select("source", _source_sort_key()).distinct()
    numbered = with_running_total(sources, "number", F.lit(1), ["queue"])
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Allocate the budget by weight, capping each source at its available tokens and redistributing the excess."""
    source_weights = weights.select(
        _source_sort_key(),
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    source_weights = source_weights.groupBy("queue").agg(
        F.max("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
    )
    sources = checkpoint_and_release_shuffle(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    available = F.col("source_size") * max_epochs
    weight = F.col("weight")

    tokens_per_weight = 0.0
    while True:
        is_capped = available <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, available).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        budget = budget_share * (total_tokens or 0)
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return (
                sources.select(
                    "queue",
                    "source_size",
                    F.least(available, weight * tokens_per_weight).alias("target"),
                ),
                budget,
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _select_final_documents(queued: DataFrame) -> DataFrame:
    """Select the final documents of each queue, with the cumulative word count after each in `served_at_close`.

    The first document that would exceed the target is deferred, and later ones that still fit are selected first. Only
    the first document of each size is a candidate, so a queue collects at most one row per size. The deferred document
    is appended last if that brings the source closer to its target.
    """
    fits = F.col("served") <= F.col("target")
    target = F.col("target")
    per_size = queued.filter(F.col("size") > 0).groupBy("queue", "target", "size")
    per_size = per_size.agg(
        F.max(F.when(fits, F.col("served")).otherwise(0)).alias("served"),
        F.min(F.when(~fits, F.struct("served", "size", "row_id", "epoch"))).alias(
            "first"
        ),
    )
    queues = per_size.groupBy("queue", "target")
    queues = queues.agg(
        F.max("served").alias("served"),
        F.sort_array(F.collect_list("first")).alias("waiting"),
    )

    def append_if(
        acc: Column, candidate: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        served = (
            F.coalesce(F.try_element_at(acc, F.lit(-1))["served"], "served")
            + candidate["size"]
        )
        return F.when(
            predicate(served),
            F.array_append(acc, candidate.withField("served", served)),
        ).otherwise(acc)

    def append_if_fits(acc: Column, candidate: Column) -> Column:
        return append_if(acc, candidate, lambda served: served <= target)

    def append_deferred_if_closer(acc: Column) -> Column:
        deferred = F.get("waiting", 0)
        return append_if(
            acc, deferred, lambda served: served - deferred["size"] / 2 < target
        )

    selected = queues.select(
        F.inline(
            F.aggregate(
                "waiting",
                F.slice("waiting", 1, 0),
                append_if_fits,
                append_deferred_if_closer,
            )
        )
    )
    return selected.select("row_id", "epoch", F.col("served").alias("served_at_close"))


def build_fair_schedule(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Determine which documents the mix includes, how often and in which order.

    `weights` has a `weight` per `source`. The budget is `budget_share` times the total word count, and no document is
    selected more than `max_epochs` times. Returns one row per `epoch` for each row of `docs`, identified by `row_id`:

    - `doc_id`, the document key (which also covers the source) and `size`
    - `source_size` and `target`: the actual and target word counts of its source
    - `finish_time`, `position` (its word offset in the mix) and `selected`

    Documents are never split; if the next one would exceed its source's target, smaller ones fill the remainder.
    The same `seed` gives the same mix under any partitioning; ties go to the smaller id. A null source is treated as a
    separate source, and duplicate rows as separate documents. Texts without words and sources without a positive
    weight are never selected. Other columns of `docs` are ignored, and empty input gives empty output.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        "doc_id", *document_key("source"), _source_sort_key(), word_count.alias("size")
    )
    doc_sizes = checkpoint_and_release_shuffle(
        doc_sizes.withColumn("row_id", F.monotonically_increasing_id())
    )
    targets, budget = _allocate_budget(doc_sizes, weights, budget_share, max_epochs)

    doc_epochs = lookup_join(doc_sizes, targets, ["queue"]).withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    shuffled = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", *KEY_COLUMNS)
    )
    queued = with_running_total(
        shuffled,
        "served",
        F.col("size"),
        ["epoch", "draw", *KEY_COLUMNS, "row_id"],
        ["queue"],
    )
    queued = checkpoint_and_release_shuffle(queued.drop("draw"))
    served_within_target = F.when(
        (F.col("size") > 0) & (F.col("served") <= F.col("target")), F.col("served")
    )
    finish_time = F.coalesce(
        F.try_divide(F.coalesce(served_within_target, "served_at_close"), "target"),
        F.lit(math.inf),
    )
    scheduled = queued.join(
        checkpoint_and_release_shuffle(_select_final_documents(queued)),
        ["row_id", "epoch"],
        "left",
    )
    scheduled = scheduled.withColumn("finish_time", finish_time).drop(
        "queue", "served", "served_at_close"
    )
    mixed = with_running_total(
        scheduled,
        "end",
        F.col("size"),
        ["finish_time", *KEY_COLUMNS, "epoch", "row_id"],
    )

    is_selected = (F.col("end") <= budget) & (F.col("finish_time") < math.inf)
    return mixed.withColumns(
        {"position": F.col("end") - F.col("size"), "selected": is_selected}
    ).drop("end")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by `build_fair_schedule`, once per `epoch`. Sort by `position` for the mix order.

    These two columns replace existing columns of the same name, and empty input gives empty output.
    """
    selected = build_fair_schedule(
        docs, weights, budget_share, max_epochs, seed
    ).filter("selected")
    return join_on_document_key(
        docs,
        checkpoint_and_release_shuffle(
            selected.select(*KEY_COLUMNS, "epoch", "position")
        ),
        "inner",
        ["source"],
        distinct=True,
    )
