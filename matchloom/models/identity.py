"""Entity resolution that assigns one id per player across providers, name variants and transfers.

A record is one provider's spelling of a player's name for a team and league-season. Names are not unique, so
records are linked only with supporting evidence:

1. A lineup team with no alias maps to the club that has the same players in the same weeks.
2. Within a club, names that differ only in case, accents or whitespace are the same player.
3. An abbreviated name ('B. Pelin') resolves to the single best-matching full name at that club.
4. A name that stops appearing at one club and soon appears at another is a transfer, unless another player with
   that name leaves or arrives around the same time. Same-name players active at the same time stay separate.
5. A record with a null team resolves to the player with that name in its league-season, if there is exactly one.

No step compares all records of a name or club pairwise, so common names cost no more than rare ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.functions.dates import appearance_day, lineup_day, try_parse_date
from matchloom.functions.id_sets import id_bitmask
from matchloom.functions.names import fold_name
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.components import connected_components
from matchloom.operators.joins import lookup_join
from matchloom.operators.ranking import top_k
from matchloom.operators.reshape import stack, union_all
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize

# Maximum gap between the active periods of two stints for them to count as a transfer.
MAX_TRANSFER_DAYS = 300
# Minimum number of shared players needed to treat two team names as the same club.
MIN_SHARED_PLAYERS = 3

_SPELLING_KEY = (*SLICE_KEY, "team", "player")
_STINT_KEY = ("name", "club", "season")


def _single_value_or_null(value: Column | str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if there is not exactly one."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def _is_abbreviated_name() -> Column:
    return F.col("name").rlike(r"^\p{L}\. ")


def _node_id(*scope_columns: str) -> Column:
    return F.md5(F.to_json(F.array("name", *scope_columns)))


def _build_player_records(
    player_feed: DataFrame,
    lineup_feed: DataFrame,
    event_feed: DataFrame,
    match_list: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Build one row per record, with its normalized `name` and activity dates.

    `weeks` is a bitmask of calendar weeks. `busy` is the active period: the mean date plus or minus one standard
    deviation, which is robust to outliers such as a postponed match from before a transfer.
    """
    event_counts = event_feed.groupBy(*_SPELLING_KEY, "match_id").count()
    event_counts = event_counts.join(
        match_list.select("match_id", "match_date"), "match_id", "left"
    )
    mentions = union_all(
        df.select(
            F.lit(source).alias("source"),
            *_SPELLING_KEY,
            try_parse_date(day).alias("day"),
            row_count.alias("times")
        )
        for source, df, day, row_count in (
            ("player_feed", player_feed, appearance_day(), F.lit(1)),
            ("lineup_feed", lineup_feed, lineup_day(), F.lit(1)),
            ("event_feed", event_counts, F.col("match_date"), F.col("count")),
        )
    )
    epoch_day = F.unix_date("day")
    mean = F.avg(epoch_day)
    stddev = F.stddev_pop(epoch_day)
    per_record = canonicalize_teams(
        mentions.dropna(subset="player"), aliases, "team"
    ).groupBy("source", *_SPELLING_KEY)
    return per_record.agg(
        F.regexp_replace(fold_name("player"), r"\s+", " ").alias("name"),
        F.sum("times").alias("feed_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.zeroifnull(id_bitmask(F.floor(epoch_day / 7))).alias("weeks"),
        F.struct(
            F.round(mean - stddev, 3).alias("start"),
            F.round(mean + stddev, 3).alias("end"),
        ).alias("busy"),
    )


def _with_clubs(records: DataFrame) -> DataFrame:
    """Add `club`: the team that other providers report for most of a lineup team's players, falling back to `team`."""
    is_lineup = F.col("source") == "lineup_feed"

    def split_by_provider(column: str) -> tuple[Column, Column]:
        return F.when(is_lineup, F.col(column)), F.when(~is_lineup, F.col(column))

    lineup_team, other_team = map(_single_value_or_null, split_by_provider("team"))
    lineup_weeks, other_weeks = map(F.bit_or, split_by_provider("weeks"))
    team_club_pairs = records.groupBy(*SLICE_KEY, "name").agg(
        lineup_team.alias("team"),
        F.when(lineup_weeks.bitwiseAND(other_weeks) != 0, other_team).alias("club"),
    )
    votes = team_club_pairs.dropna().groupBy("team", "club").count()
    has_majority = (F.max("count") >= MIN_SHARED_PLAYERS) & (
        2 * F.max("count") > F.sum("count")
    )
    clubs = votes.groupBy("team").agg(
        F.when(has_majority, F.max_by("club", "count")).alias("club")
    )
    return lookup_join(records, clubs, ["team"]).withColumn(
        "club", F.coalesce("club", "team")
    )


def _with_full_names(records: DataFrame) -> DataFrame:
    """Expand each abbreviated `name` that has a single best-matching full name at the same club.

    A full name that the same provider also uses that season is most likely a teammate, so it ranks last.
    Candidates are then ranked by the number of shared weeks, then by whether they share a season.
    """
    with_club = records.dropna(subset="club")
    abbreviated = (
        with_club.filter(_is_abbreviated_name())
        .groupBy(*_STINT_KEY, "source")
        .agg(F.bit_or("weeks").alias("weeks"))
    )
    candidates = with_club.filter(~_is_abbreviated_name()).select(
        "club",
        F.regexp_replace("name", r"^(\p{L})\S* ", "$1. ").alias("name"),
        F.struct("name", "season", "source", "weeks").alias("full"),
    )
    same_season = F.col("season") == F.col("full.season")
    shared_weeks = F.when(
        same_season, F.col("weeks").bitwiseAND(F.col("full.weeks"))
    ).otherwise(0)
    score = F.struct(
        ~F.bool_or(same_season & (F.col("source") == F.col("full.source"))),
        F.bit_count(F.bit_or(shared_weeks)),
        F.bool_or(same_season),
    )
    pairs = lookup_join(candidates, abbreviated, ["club", "name"], "inner")
    scored_pairs = pairs.groupBy(
        *_STINT_KEY, F.col("full.name").alias("full_name")
    ).agg(score.alias("fit"))
    top_two = top_k(
        scored_pairs, [F.desc("fit"), "full_name"], 2, by=_STINT_KEY
    ).groupBy(*_STINT_KEY)
    is_unambiguous = (F.count("*") == 1) | (F.min("fit") < F.max("fit"))
    full_names = top_two.agg(
        F.when(is_unambiguous, F.min_by("full_name", "place")).alias("full_name")
    )
    return lookup_join(records, full_names, _STINT_KEY).withColumns(
        {
            "spelled": F.col("name"),
            "name": F.coalesce("full_name", "name"),
            "matched_by": F.when(F.isnull("full_name"), "name").otherwise("short_name"),
        }
    )


def _find_transfer_links(records: DataFrame) -> DataFrame:
    """Return transfer edges from node `a` (a name at its old club) to node `b` (the same name at its new club).

    Each name's arrivals and departures are aggregated per day and scanned in order, so the number of dates bounds
    the window partition. The scan runs across all leagues and again per league, where same-name players elsewhere
    cannot cause ambiguity. Event logs cover few matches, so their dates are used only if no other provider has any.
    """
    eligible = records.filter(~_is_abbreviated_name()).dropna(
        subset=["club", "first_day"]
    )
    eligible = eligible.withColumn("within", F.explode(F.array("league", F.lit(None))))
    best_record = F.max(F.struct(F.col("source") != "event_feed", "feed_rows", "busy"))
    stints = eligible.groupBy(*_STINT_KEY, "within").agg(
        best_record["busy"].alias("busy")
    )
    boundaries = stack(
        "leaves", ["day"], {False: [F.floor("busy.start")], True: [F.floor("busy.end")]}
    )
    per_day = stints.select("name", "within", "club", boundaries).groupBy(
        "name", "within", "day", "leaves"
    )
    changes = per_day.agg(_single_value_or_null("club").alias("club"))

    window = Window.partitionBy("name", "within").orderBy("day", "leaves")

    def has_nearby_change(offset: int, departure: bool) -> Column:
        gap_days = F.abs(F.col("day") - F.lead("day", offset).over(window))
        return (
            (F.lead("leaves", offset).over(window) == departure)
            & (gap_days <= MAX_TRANSFER_DAYS)
        ).eqNullSafe(True)

    is_transfer = (
        F.col("leaves")
        & has_nearby_change(1, departure=False)
        & ~has_nearby_change(-1, departure=True)
        & ~has_nearby_change(2, departure=False)
    )
    flagged_changes = changes.withColumns(
        {"is_move": is_transfer, "next_club": F.lead("club").over(window)}
    )
    transfers = flagged_changes.filter(
        F.col("is_move") & (F.col("club") != F.col("next_club"))
    )
    return transfers.select(
        _node_id("club").alias("a"), _node_id("next_club").alias("b")
    )


def _with_person_ids(records: DataFrame) -> DataFrame:
    """Add `person`, an id shared by all records of one player, and `node`, the id of a name at a club."""
    components = connected_components(materialize(_find_transfer_links(records)))
    # Without a club, there is no evidence to link a name across league-seasons.
    node = F.when(F.isnull("club"), _node_id(*SLICE_KEY)).otherwise(_node_id("club"))
    records = lookup_join(records.withColumn("node", node), components, ["node"])
    return records.withColumn("person", F.coalesce("component", "node"))


def resolve_players(
    player_feed: DataFrame,
    lineup_feed: DataFrame,
    event_feed: DataFrame,
    match_list: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Build a crosswalk from each source, league-season, canonical team and raw `player` to a `player_id`.

    Join a feed to it on those columns for player-level analysis. The id is a hash of the player's name and
    earliest club, so it is stable across later seasons and transfers. `matched_by` gives the matching rule:
    'name', 'short_name' (expanded abbreviation) or 'slice' (league-season). `feed_rows` is the source row count.
    """
    records = materialize(
        _build_player_records(player_feed, lineup_feed, event_feed, match_list, aliases)
    )
    for step in (_with_clubs, _with_full_names, _with_person_ids):
        records = materialize(step(records))

    with_team = records.dropna(subset="team")
    person_by_name = with_team.groupBy(*SLICE_KEY, "spelled").agg(
        _single_value_or_null("person").alias("bearer")
    )
    without_team = lookup_join(
        records.filter(F.isnull("team")), person_by_name, [*SLICE_KEY, "spelled"]
    ).withColumns(
        {
            "person": F.coalesce("bearer", "person"),
            "matched_by": F.when(F.isnull("bearer"), "name").otherwise("slice"),
        }
    )
    earliest = F.min(F.struct("season", F.isnull("first_day"), "first_day", "node"))
    preferred_spelling = F.min(
        F.struct(F.col("source") == "lineup_feed", -F.col("feed_rows"), "player")
    )
    players = records.groupBy("person").agg(
        earliest["node"].alias("player_id"),
        F.trim(preferred_spelling["player"]).alias("player_name"),
    )
    return lookup_join(
        union_all([with_team, without_team]), players, ["person"]
    ).select(
        "source",
        *_SPELLING_KEY,
        "player_id",
        "player_name",
        "matched_by",
        "first_day",
        "last_day",
        "feed_rows"
    )
