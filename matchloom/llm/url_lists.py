"""Classify web captures against the blocklists and allowlists in effect on their fetch date.

A list is a log of dated entries. Each entry blocks, allows or delists a host with an optional path. The log is
converted to validity intervals, and an as-of join matches each capture to the entries in effect when it was
fetched. A domain that changed owners is therefore classified by its status at the time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.llm.documents import let, unused_column_name
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.operators.joins import lookup_join

# Captures the host and path of a URL. Scheme, user and port are optional.
_URL_PATTERN = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?+(/[^?#\s]*+)?"
_NUMERIC_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"
_MATCHED_RULE_COLUMNS = ("listed_as", "list_action", "listed_since")


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
    return (
        F.when(segment == "..", parent)
        .when(segment == ".", path)
        .otherwise(F.array_append(path, segment))
    )


def _parse_url(url_col: str) -> Column:
    """Parse a URL into host `labels` (top-level domain first) and path `segments`."""
    host = F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1))
    path = F.regexp_extract(url_col, _URL_PATTERN, 2)
    labels = F.when(host.rlike(_NUMERIC_HOST_PATTERN), F.array(host)).otherwise(
        F.reverse(F.split(host, r"\."))
    )
    escaped = F.replace(
        F.regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    decoded = F.coalesce(F.try_url_decode(escaped), path)

    def resolve_dot_segments(segments: Column) -> Column:
        resolved = F.aggregate(
            segments, F.array().cast("array<string>"), _resolve_path_segment
        )
        return F.when(
            F.arrays_overlap(segments, F.lit([".", ".."])), resolved
        ).otherwise(segments)

    segments = let(F.array_remove(F.split(decoded, "/"), ""), resolve_dot_segments)
    return F.struct(
        F.array_remove(labels, "").alias("labels"), segments.alias("segments")
    )


def _truncate_address(
    address: Column, max_labels: Column | int, max_segments: Column | int
) -> Column:
    """Truncate an address to at most `max_labels` host labels and `max_segments` path segments."""
    host = F.slice(address["labels"], 1, max_labels)
    path = F.slice(address["segments"], 1, max_segments)
    return F.struct(host.alias("labels"), path.alias("segments"))


def _format_scope(address: Column) -> Column:
    """Format an address as `host/path`."""
    return F.concat_ws(
        "/", F.array_join(F.reverse(address["labels"]), "."), address["segments"]
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals `[valid_from, valid_to)` in which each `scope` was blocked or allowed.

    `entries` has a `pattern` (a host and its subdomains, with an optional path prefix), an `action` (`block`,
    `allow` or `remove`), an `effective_on` date and optionally `expires_on`. An entry is valid until it expires or
    the next entry for its scope takes effect; `valid_to` is null if it is open-ended. Same-day ties are broken by
    action (`block`, then `allow`, then `remove`) and then by latest expiry. Entries without a host, a date or a
    known action are ignored.
    """
    address = _parse_url("pattern")
    expires_on = F.col("expires_on") if "expires_on" in entries.columns else F.lit(None)
    events = entries.select(
        F.size(address["labels"]).alias("labels"),
        F.size(address["segments"]).alias("segments"),
        _format_scope(address).alias("scope"),
        F.col("effective_on").try_cast("date").alias("valid_from"),
        expires_on.try_cast("date").alias("expires_on"),
        F.array_position(F.lit(["remove", "allow", "block"]), F.col("action")).alias(
            "strength"
        ),
        "action",
    ).filter(
        (F.col("labels") > 0)
        & F.col("valid_from").isNotNull()
        & (F.col("strength") > 0)
    )

    highest_priority = F.max(
        F.struct("strength", F.isnull("expires_on"), "expires_on", "action")
    )
    daily_entries = events.groupBy("scope", "labels", "segments", "valid_from").agg(
        highest_priority.alias("entry")
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("scope").orderBy("valid_from")
    )
    intervals = daily_entries.withColumns(
        {
            "valid_to": F.least(next_valid_from, "entry.expires_on"),
            "action": F.col("entry.action"),
        }
    )
    is_non_empty = F.col("valid_to").isNull() | (
        F.col("valid_to") > F.col("valid_from")
    )
    return intervals.filter((F.col("action") != "remove") & is_non_empty).drop("entry")


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join each probe row to the interval for its `scope` that is valid on its `day`.

    Intervals are first expanded to the months in which their scope is probed. Adding the month to the join key
    reduces skew from hot hosts and limits each probe to one interval per day of the month, however often the
    listing changed.
    """

    def overlaps(first_day: Column, last_day: Column) -> Column:
        return (F.col("valid_from") <= last_day) & F.coalesce(
            first_day < F.col("valid_to"), F.lit(True)
        )

    day, month = F.col("day"), F.col("month")
    probes = probes.withColumn("month", F.trunc(day, "month"))
    candidate_intervals = lookup_join(
        probes.select("scope", "month").distinct(), intervals, ["scope"], "inner"
    )
    monthly_intervals = candidate_intervals.filter(overlaps(month, F.last_day(month)))
    return lookup_join(probes, monthly_intervals, ["scope", "month"], "inner").filter(
        overlaps(day, day)
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture by matching its `url` and `fetched_at` to `build_validity_intervals(entries)`. Adds:

    - `listed_as`, `list_action`, `listed_since`: the most specific entry in effect, or nulls. The longest host
      takes precedence, then the longest path, so an entry can allow part of a blocked site
    - `blocked`: whether that entry's action is `block`

    Hosts match case-insensitively on whole labels. Paths match on whole segments after percent-decoding and
    resolving dot segments. Scheme, user, port, query and fragment are ignored. A capture without a host or a
    timestamp matches nothing and is not blocked. All rows are returned, including duplicates, and the added
    columns overwrite any with the same name. An empty list blocks nothing.
    """
    intervals = checkpoint_and_release_shuffle(build_validity_intervals(entries))
    max_labels, max_segments = (
        depth or 0
        for depth in intervals.agg(F.max("labels"), F.max("segments")).first()
    )
    # No entry is deeper than this, so captures with the same truncated address and date can share one lookup.
    key_exprs = (
        _truncate_address(_parse_url("url"), max_labels, max_segments),
        F.col("fetched_at").try_cast("date"),
    )
    distinct_keys = checkpoint_and_release_shuffle(
        captures.select(*key_exprs)
        .toDF("place", "day")
        .filter(F.col("day").isNotNull())
        .distinct()
    )

    address = F.col("place")
    depths = F.sequence(F.lit(0), F.size(address["segments"]))
    scopes = F.transform(
        address["labels"],
        lambda _, i: F.transform(
            depths, lambda n: _format_scope(_truncate_address(address, i + 1, n))
        ),
    )
    probes = distinct_keys.withColumn("scope", F.explode(F.flatten(scopes)))
    most_specific = F.max(
        F.struct("labels", "segments", "scope", "action", "valid_from")
    )
    best_matches = (
        _as_of_join(probes, intervals)
        .groupBy("place", "day")
        .agg(most_specific.alias("entry"))
    )

    join_keys = [
        unused_column_name(captures, "place"),
        unused_column_name(captures, "day"),
    ]
    matched_rules = best_matches.select(
        "place", "day", "entry.scope", "entry.action", "entry.valid_from"
    ).toDF(*join_keys, *_MATCHED_RULE_COLUMNS)
    classified = (
        captures.withColumns(dict(zip(join_keys, key_exprs)))
        .drop(*_MATCHED_RULE_COLUMNS)
        .join(checkpoint_and_release_shuffle(matched_rules), join_keys, "left")
    )
    return classified.drop(*join_keys).withColumn(
        "blocked", F.col("list_action").eqNullSafe("block")
    )
