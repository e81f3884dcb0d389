"""Count the rows a filter chain removes at each step, for every filter order, in a single pass over the data.

Spark counts the rows of each group (`part`) by which filters they fail. Those counts form a tensor with one axis of
length two, pass or fail, per filter. Each step metric, such as "passes the earlier filters and fails this one,
regardless of the later ones", selects pass, fail or both on each axis, so one `einsum` computes it for all steps of
all orders. Groups are contracted in parallel, and each contributes at most one row per cell, regardless of its size.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.documents import document_key, text_or_empty
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.operators.joins import lookup_join

# Eight filters have 40,320 permutations, which produce 322,560 result rows per group.
MAX_FILTERS = 8

_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]])
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def _contract_tensor(tensor: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract `tensor[measure, *cell]` with each `selectors[row, axis]`, returning sums indexed by `[measure, row]`."""
    filter_axes = range(tensor.ndim - 1)
    measure_axis = len(filter_axes)
    row_axis = len(filter_axes) + 1
    operands = [
        operand
        for axis in filter_axes
        for operand in (selectors[:, axis], [row_axis, axis])
    ]
    return np.einsum(
        tensor, [measure_axis, *filter_axes], *operands, [measure_axis, row_axis]
    )


def _audit_tensor(
    tensor: np.ndarray, filter_codes: str, loss_names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute one group's audit columns. Measure 0 of `tensor` counts all rows; the rest correspond to `loss_names`."""
    num_filters = len(filter_codes)
    orders = np.array(list(permutations(range(num_filters))))
    steps = np.tile(np.arange(num_filters), len(orders))
    filter_ids = orders.ravel()
    # For each result row and filter: 0 if the filter runs before the current step, 1 if at it and 2 if after it.
    relative_positions = (
        np.sign(np.repeat(orders.argsort(axis=1), num_filters, axis=0) - steps[:, None])
        + 1
    )

    def count_rows(
        earlier: np.ndarray, current: np.ndarray, later: np.ndarray
    ) -> np.ndarray:
        return _contract_tensor(
            tensor, np.array([earlier, current, later])[relative_positions]
        )

    removed_counts, *loss_counts = count_rows(_PASS, _FAIL, _ALL)
    removed_per_filter = np.array(
        [
            removed_counts[filter_ids == filter_id].sum()
            for filter_id in range(num_filters)
        ]
    )
    return {
        "filter_order": np.repeat(
            list(map("".join, permutations(filter_codes))), num_filters
        ),
        "step": (steps + 1).astype(np.int32),
        "kept": count_rows(_PASS, _PASS, _ALL)[0],
        "removed": removed_counts,
        "redundant": count_rows(_ALL, _FAIL, _ALL)[0] - removed_counts,
        "unique_fails": count_rows(_PASS, _FAIL, _PASS)[0],
        **dict(zip(loss_names, loss_counts)),
        "shapley": removed_per_filter[filter_ids],
    }


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics with one row per `part` (the value of `group_key`), `filter_order` and 1-based `step`.

    `fail_conditions` maps each filter's single-letter code to the condition under which a row fails it. The metrics are:

    - `kept` and `removed`: rows remaining after the step, and rows removed by it
    - `redundant`: rows that fail the step's filter but were removed earlier
    - `unique_fails`: rows that fail this filter and no other
    - one column per entry of `loss_conditions`: rows removed by the step that meet that condition
    - `shapley`: rows the filter removes, summed over all orders; divide by the number of orders for its Shapley value

    A null condition is treated as false, and a null group key as the empty string. Rows are not deduplicated, input
    column names do not affect the result, and empty input produces empty output.
    """
    filter_codes = "".join(fail_conditions)
    loss_conditions = dict(loss_conditions or {})
    if not 0 < len(fail_conditions) <= MAX_FILTERS or any(
        len(code) != 1 for code in fail_conditions
    ):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by a single letter"
        )
    loss_names = list(loss_conditions)
    failure_mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(reversed(fail_conditions.values()))
    )
    cells = df.groupBy(
        F.coalesce(group_key.cast("string"), F.lit("")).alias("part"),
        failure_mask.alias("cell"),
    )
    cells = cells.agg(
        F.array(F.count("*"), *map(F.count_if, loss_conditions.values())).alias(
            "counts"
        )
    )

    def audit_group(cell_counts: pa.Table) -> pa.Table:
        dense_counts = np.zeros((2 ** len(filter_codes), 1 + len(loss_names)), np.int64)
        dense_counts[cell_counts["cell"].to_numpy()] = cell_counts["counts"].to_pylist()
        columns = _audit_tensor(
            dense_counts.T.reshape(-1, *[2] * len(filter_codes)),
            filter_codes,
            loss_names,
        )
        return pa.table(
            {"part": pa.repeat(cell_counts["part"][0], len(columns["step"])), **columns}
        )

    metrics_schema = ", ".join(
        f"`{name}` long" for name in (*_COUNT_COLUMNS, *loss_names, "shapley")
    )
    return cells.groupBy("part").applyInArrow(
        audit_group, f"part string, filter_order string, step int, {metrics_schema}"
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the cheapest `filter_order`, its `cost` and the `worst_cost` for each `part` of an `audit_filters` result.

    All orders keep the same rows, but each filter incurs its entry in `costs` for every row it evaluates. Filters
    without an entry cost nothing. Ties go to the order that sorts first, and empty input produces empty output.
    """
    filter_code = F.substring("filter_order", F.col("step"), 1)
    input_count = F.col("kept") + F.col("removed")
    # Sum in the order of `costs` rather than step order, so that floating-point rounding does not break ties.
    filter_costs = (
        F.sum(F.when(filter_code == code, input_count).otherwise(0)) * cost
        for code, cost in costs.items()
    )
    order_costs = audit.groupBy("part", "filter_order").agg(
        sum(filter_costs, F.lit(0.0)).alias("cost")
    )
    best_order = F.min(F.struct("cost", "filter_order")).alias("best")
    worst_cost = F.max("cost").alias("worst_cost")
    return (
        order_costs.groupBy("part")
        .agg(best_order, worst_cost)
        .select("part", "best.filter_order", "best.cost", "worst_cost")
    )


def flag_exact_duplicates(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and add `is_later_copy`, which is true if a document with a smaller id has identical text.

    Texts of any length are shuffled as SHA-256 digests, and a null text is treated as empty. Null ids sort last, and
    rows tied for the smallest id are all originals. The join key includes the id as well as the digest, which avoids
    skew from large duplicate groups. Columns that are not selected are ignored.
    """
    doc_key, _ = document_key()
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    hashed_docs = checkpoint_and_release_shuffle(
        docs.select(doc_key, digest, F.struct(*columns).alias("asked"))
    )
    originals = hashed_docs.groupBy("digest").agg(
        F.min("doc_key").alias("doc_key"), F.lit(True).alias("is_first")
    )
    flagged_docs = lookup_join(hashed_docs, originals, ["digest", "doc_key"])
    output_struct = F.col("asked").withField("is_later_copy", F.isnull("is_first"))
    return flagged_docs.select(output_struct.alias("asked")).select("asked.*")
