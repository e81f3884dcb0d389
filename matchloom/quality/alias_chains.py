"""Audit of the manually maintained alias table.

Names are resolved with a single lookup. If an alias points to another alias, canonicalization is not idempotent
and one club ends up under two names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.names import fold_name
from matchloom.operators.chains import resolve_chains


def audit_aliases(aliases: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Return each alias with its fully resolved `final_name`, chain length (`hops`), `uses` and `status`.

    `name_counts` holds the `occurrences` of each `raw_name` in the feeds. The status is the first that applies:
    'cycle' if the chain never terminates, 'chain' if it takes multiple hops, 'unclean' if normalization would change
    the alias or its target, 'unused', or else 'ok'. Canonicalization is idempotent if only the last two occur.
    """
    resolved = resolve_chains(
        aliases.select(
            F.col("alias_name").alias("source"), F.col("canonical_name").alias("target")
        )
    )
    resolved = resolved.withColumnsRenamed(
        {"source": "alias_name", "end": "final_name"}
    )
    usage_counts = name_counts.groupBy(fold_name("raw_name").alias("alias_name")).agg(
        F.sum("occurrences").alias("uses")
    )
    entries = (
        aliases.join(resolved, "alias_name")
        .join(usage_counts, "alias_name", "left")
        .fillna(0, "uses")
    )

    alias_unnormalized, target_unnormalized = (
        fold_name(name) != F.col(name) for name in ("alias_name", "canonical_name")
    )
    status = F.when(F.isnull("hops"), "cycle").when(F.col("hops") > 1, "chain")
    status = (
        status.when(alias_unnormalized | target_unnormalized, "unclean")
        .when(F.col("uses") == 0, "unused")
        .otherwise("ok")
    )
    return entries.withColumn("status", status)
