"""Atomic full overwrites of individual raw tables and models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchloom.models.lineage import MODELS
from matchloom.session import create_small_df
from matchloom.storage.lake import Lake
from matchloom.storage.loading import BATCH_ITEM_ERRORS, log_failure


@dataclass(frozen=True)
class TableReplacement:
    """A request to overwrite a raw table or model. `rows` is called lazily, so it sees earlier writes in the batch."""

    table: str
    rows: Callable[[Lake], DataFrame]


def recompute_model(lake: Lake, name: str) -> DataFrame:
    """Recompute a model from the current raw tables, ignoring any materialized upstream models."""
    return (
        MODELS[name].build(recompute_model(lake, MODELS[name].source))
        if name in MODELS
        else lake.raw(name).read_or_empty()
    )


def replace_table(lake: Lake, replacement: TableReplacement) -> None:
    """Overwrite a table atomically. Empty input is allowed for models, which can be rebuilt, but not for raw tables."""
    is_model = replacement.table in MODELS
    table = lake.model(replacement.table) if is_model else lake.raw(replacement.table)
    df = replacement.rows(lake)
    if not is_model and df.isEmpty():
        raise ValueError(f"There are no rows to replace {replacement.table} with")
    table.replace_all(df)


def replace_tables(
    lake: Lake,
    replacements: Sequence[TableReplacement],
    after_item: Callable[[int], None] = lambda item_number: None,
) -> DataFrame:
    """Run replacements in order, continuing on failure, and return one status row per replacement."""
    report_rows = []
    for item_number, replacement in enumerate(replacements, start=1):
        error = None
        try:
            replace_table(lake, replacement)
        except BATCH_ITEM_ERRORS as exc:
            error = log_failure(item_number, replacement.table, exc)
        report_rows.append(
            (item_number, replacement.table, "failed" if error else "ok", error)
        )
        after_item(item_number)
    return create_small_df(
        lake.spark,
        report_rows,
        "item int, table_name string, status string, error string",
    )
