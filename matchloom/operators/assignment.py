"""One-to-one matching of dated rows to partner records whose dates may differ by a day or two.

A row can only compete for a partner with rows in the same group and on nearby dates. Window functions therefore
split each group's timeline into independent clusters (gaps and islands). Nearly all clusters have a single row,
whose best candidate is picked in the JVM. The rest are solved exactly by dynamic programming in date order.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.session import materialize


def best_partners(
    days: Sequence[int], candidate_days: Sequence[Sequence[int]], max_shift: int
) -> list[int | None]:
    """Return the assigned partner day for each row in a cluster, or None if the row is unmatched.

    `days` and each row's `candidate_days` must be sorted in ascending order. The state only needs to track which
    partners within the current date window are already assigned, so there are at most `2 ** (2 * max_shift + 1)`
    states per row and the runtime is linear in the number of rows.
    """

    def iter_transitions(
        row: int, state: frozenset[int]
    ) -> Iterator[tuple[int | None, frozenset[int]]]:
        assigned_days = frozenset(day for day in state if day >= days[row] - max_shift)
        yield from (
            (day, assigned_days | {day})
            for day in candidate_days[row]
            if day not in assigned_days
        )
        yield None, assigned_days

    states = [{frozenset()}]
    for row in range(len(days)):
        states.append(
            {
                next_state
                for state in states[row]
                for _, next_state in iter_transitions(row, state)
            }
        )

    def score_link(row: int, day: int | None) -> int:
        """Score a link so that one extra link outweighs any number of same-day bonuses."""
        return 0 if day is None else len(days) + 1 + (day == days[row])

    best_scores, best_transitions = dict.fromkeys(states[-1], 0), []
    for row in reversed(range(len(days))):
        transition_scores = {
            state: {
                (day, next_state): score_link(row, day) + best_scores[next_state]
                for day, next_state in iter_transitions(row, state)
            }
            for state in states[row]
        }
        best_scores = {
            state: max(scores.values()) for state, scores in transition_scores.items()
        }
        best_transitions.append(
            {
                state: max(scores, key=scores.get)
                for state, scores in transition_scores.items()
            }
        )

    partners, state = [], frozenset()
    for transition_by_state in reversed(best_transitions):
        day, state = transition_by_state[state]
        partners.append(day)
    return partners


def assign_by_day(
    candidates: DataFrame,
    by: Sequence[str],
    day_col: str,
    partner_day_col: str,
    max_shift: int,
) -> DataFrame:
    """Return the subset of `candidates` that forms the optimal one-to-one matching of rows to partners.

    Candidates must be distinct, each pairing a row with a partner at most `max_shift` days away. Within a `by`
    group, a partner is identified by `partner_day_col` and a row by all other columns. The optimal matching has
    the most links, then the most same-day links. Ties are broken by ordering rows by `day_col` and their remaining
    columns, and giving each the earliest possible partner. With few rows per day, the date range bounds group size.
    """
    row_key = [
        day_col,
        *(
            name
            for name in candidates.columns
            if name not in (*by, day_col, partner_day_col)
        ),
    ]
    candidate_days = F.sort_array(F.collect_list(F.unix_date(partner_day_col))).alias(
        "_options"
    )
    df = candidates.repartition(*by).groupBy(*by, *row_key).agg(candidate_days)

    window = Window.partitionBy(*by).orderBy(*row_key)
    df = df.withColumn(
        "_stands_apart",
        F.datediff(day_col, F.lag(day_col).over(window)) > 2 * max_shift,
    )
    df = df.withColumn("_contest", F.count_if("_stands_apart").over(window))
    cluster_rows = F.sort_array(F.collect_list(F.struct(*row_key, "_options"))).alias(
        "_rivals"
    )
    clusters = materialize(df.groupBy(*by, "_contest").agg(cluster_rows))

    days = F.transform("_rivals", lambda row: F.unix_date(row[day_col]))
    candidate_days = F.col("_rivals._options")
    single_row_partners = F.array(
        F.when(F.array_contains(candidate_days[0], days[0]), days[0]).otherwise(
            candidate_days[0][0]
        )
    )
    multi_row_partners = F.udf(best_partners, "array<int>", useArrow=True)(
        days, candidate_days, F.lit(max_shift)
    )
    assigned = clusters.filter(F.size("_rivals") == 1).withColumn(
        "_partners", single_row_partners
    )
    assigned = assigned.unionByName(
        clusters.filter(F.size("_rivals") > 1).withColumn(
            "_partners", multi_row_partners
        )
    )
    links = assigned.select(
        *by, F.inline_outer(F.arrays_zip("_rivals", "_partners"))
    ).dropna(subset="_partners")
    links = links.select(
        *by, "_rivals.*", F.date_from_unix_date("_partners").alias(partner_day_col)
    )
    return links.select(*candidates.columns)
