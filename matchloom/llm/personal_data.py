"""PII detection and redaction using only built-in Spark expressions.

Strict patterns detect e-mail addresses, IP addresses, card numbers and phone numbers, and cues such as "password="
detect secrets. These matches seed a bootstrapping search (Agichtein and Gravano, 2000): the tokens around a mention
are its *contexts*, and confidence is propagated over the bipartite graph of contexts and values. A context that
reliably indicates one PII kind, such as "call me on ...", detects identifiers in formats that the strict patterns
miss, which in turn yield new contexts.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    document_key,
    let,
    unused_column_name,
    text_or_empty,
)
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.operators.joins import lookup_join
from matchloom.session import relay, create_small_df

logger = logging.getLogger(__name__)

_BLOCK_CHARS = 1024
_UNKNOWN_KIND = "unknown"
# A token is a run of alphanumerics or a run of symbols. A context is one or two tokens plus a mention placeholder.
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]++"
_TWO_TOKENS_PATTERN = rf"\A(?:\s*+(?:{_TOKEN_PATTERN})){{0,2}}"
_MENTION_PLACEHOLDER = "\t"
# Number of characters before a value to search for cues.
_CUE_CHARS = 64
# Broadcasting this many phrases takes a few MB.
_MAX_BROADCAST_PHRASES = 200_000

# Minimal format a value must match for bootstrapping to assign it each kind.
SHAPE_PATTERNS = {
    "email": r"\w@+\w",
    "ip": r"\A(?:[0-9]{1,3}(?:[.-][0-9]{1,3}){3}|(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{0,4})\z",
    "card": r"\A(?:[0-9][ .-]{0,2}){12,19}\z",
    "phone": r"\A[(+]?(?:[0-9][ ().-]{0,2}){7,15}(?:[xX][0-9]{1,5})?\z",
    "secret": r"\A(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[\w.+-]{16,}+\z",
}
# Prefixes that mark the candidate identifier immediately after them as a seed of the given kind.
CUE_PATTERNS = {
    "secret": r"""(?i)(?:(?:pass(?:word|wd)|secret|token|(?:api|access|secret)[_-]?key)["']?\s*[=:]|bearer\s)\s*["']?"""
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Seed cues and thresholds for PII bootstrapping.

    `cues` maps kinds to patterns that provide seeds in addition to the strict matches.

    A context's confidence for a kind is the summed confidence of its distinct values of that kind, divided by its
    total value count plus one. Values of unknown kind are weighted by `unknown_weight` in that count. A context
    must also be specific: at least `min_specificity` of its occurrences must have a mention at the placeholder.

    In a large corpus, every common term appears in some trusted context by chance. A value is therefore accepted only
    if it matches its kind's shape pattern and at least `min_share` of the contexts of its distinct uses vote for it.

    Bootstrapping runs until a pass finds no new values. A warning is logged if it reaches the `passes` limit first.
    """

    passes: int | None = None
    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    min_share: float = 0.05
    min_specificity: float = 0.2
    cues: Mapping[str, str] = field(default_factory=CUE_PATTERNS.copy)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value),
        F.lit(0),
        lambda total, value: total + value,
    )
    return F.when(
        F.length(_extract_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


# Regex and validator for each kind. The possessive quantifiers and look-behinds do not affect the matches; they
# prevent stack overflows and quadratic runtime in Java's regex engine on very long runs.
_PII_MATCHERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: F.forall(
            F.split(match, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    "card": (r"[0-9](?:[ -]?[0-9]){15,}+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
    # Candidate identifiers: seven or more grouped digits, or a token containing a digit or an at sign.
    _UNKNOWN_KIND: (
        r"(?<![\w.%+:-])(?:[(+]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+\w*+"
        r"|(?=[A-Za-z_.%+:-]*+[0-9@])(?=\S{6})\w++(?:[@.%+:-]{1,2}+\w++)*+)",
        lambda match: F.length(match) >= 6,
    ),
}
PII_KINDS = tuple(kind for kind in _PII_MATCHERS if kind != _UNKNOWN_KIND)


def _matches(kind: str) -> Column:
    """Return all matches of `kind`, each with its surrounding text and its end offset from the previous match's end."""
    pattern, is_valid = _PII_MATCHERS[kind]

    def build_matches(gaps: Column) -> Column:
        def build_match_struct(match: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                match.alias("value"),
                is_valid(match).alias("is_valid"),
                (F.length(gaps[index]) + F.length(match)).alias("advance"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        matches = F.transform(
            F.regexp_extract_all("text", F.lit(pattern), 0), build_match_struct
        )
        return F.when(F.size(gaps) > 1, matches).otherwise(F.array())

    return let(F.split("text", pattern), build_matches)


def _extract_contexts() -> Column:
    """Return a mention's contexts, where present: the previous token, the previous two tokens and the next two."""

    def extract_nearest_tokens(text: Column) -> Column:
        return F.regexp_extract_all(
            F.regexp_extract(text, _TWO_TOKENS_PATTERN, 0), F.lit(_TOKEN_PATTERN), 0
        )

    def format_contexts(left: Column, right: Column) -> Column:
        preceding = [F.reverse(F.get(left, 1)), F.reverse(F.get(left, 0))]
        placeholder = F.lit(_MENTION_PLACEHOLDER)
        ngrams = (
            [preceding[1], placeholder],
            [*preceding, placeholder],
            [placeholder, F.get(right, 0), F.get(right, 1)],
        )
        return F.array(
            *(
                F.when(F.concat(*ngram).isNotNull(), F.lower(F.concat_ws(" ", *ngram)))
                for ngram in ngrams
            )
        )

    neighbour_tokens = F.array(extract_nearest_tokens(F.reverse("before"))), F.array(
        extract_nearest_tokens(F.col("after"))
    )
    return F.array_compact(F.zip_with(*neighbour_tokens, format_contexts)[0])


def _extract_mentions(docs: DataFrame, cues: Mapping[str, str]) -> DataFrame:
    """Return each document's valid strict matches and the candidate identifiers that do not overlap them."""
    prefix = F.right("before", F.lit(_CUE_CHARS))
    cue_kinds = [
        F.when(prefix.rlike(rf"(?:{cue})\z"), kind) for kind, cue in cues.items()
    ]
    context_columns = {
        "contexts": _extract_contexts(),
        "cued_as": F.coalesce(*cue_kinds, F.lit(None).cast("string")),
    }
    texts = docs.filter(text_or_empty().rlike("[0-9@]")).select(
        *document_key(), text_or_empty().alias("text")
    )
    matches = texts.select(
        *KEY_COLUMNS, F.inline(F.concat(*map(_matches, _PII_MATCHERS)))
    ).withColumns(context_columns)
    matches = matches.drop("before", "after").distinct().repartition(*KEY_COLUMNS)
    end = F.sum("advance").over(
        Window.partitionBy(*KEY_COLUMNS, "kind").orderBy("number")
    )
    spans = (
        matches.withColumn("end", end)
        .filter("is_valid")
        .withColumn("start", F.col("end") - F.length("value"))
    )

    is_seed = F.col("kind") != _UNKNOWN_KIND
    doc_window = Window.partitionBy(*KEY_COLUMNS)
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    mentions = spans.withColumn("overlaps", overlaps).filter(
        is_seed | ~F.col("overlaps")
    )
    return mentions.select(
        *KEY_COLUMNS, "kind", "start", "end", "value", "contexts", "cued_as"
    )


def _select_trusted_contexts(
    graph: DataFrame, known_values: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return contexts that meet `min_confidence`, each with its top `kind`. Ties go to the last kind alphabetically."""
    per_kind = (
        lookup_join(graph, known_values, ["value"])
        .groupBy("context", "kind")
        .agg(F.count("*").alias("values"), F.sum("confidence").alias("support"))
    )
    weighted_count = F.sum(
        F.col("values")
        * F.when(F.col("kind").isNull(), config.unknown_weight).otherwise(1.0)
    )
    best = F.max(F.struct("support", "kind"))
    confidence = F.round(best["support"] / (weighted_count + 1), 9)
    scored = per_kind.groupBy("context").agg(
        best["kind"].alias("kind"), confidence.alias("confidence")
    )
    return scored.filter(F.col("confidence") >= config.min_confidence)


def _compute_specificity(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Compute each context's `mentions` as a fraction of all occurrences of its tokens in `docs`."""

    def build_ngrams(tokens: Column) -> Column:
        return F.concat(
            tokens,
            F.transform(
                tokens,
                lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1)),
            ),
        )

    contexts = contexts.withColumn(
        "phrase", F.xxhash64(F.btrim("context", F.lit(f" {_MENTION_PLACEHOLDER}")))
    )
    phrases = contexts.select("phrase")
    phrases = (
        F.broadcast(phrases) if phrases.count() <= _MAX_BROADCAST_PHRASES else phrases
    )
    ngrams = let(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN_PATTERN), 0),
        build_ngrams,
    )
    occurrences = docs.select(F.explode_outer(ngrams).alias("text")).select(
        F.xxhash64("text").alias("phrase")
    )
    counts = contexts.join(
        occurrences.join(phrases, "phrase", "left_semi").groupBy("phrase").count(),
        "phrase",
        "left",
    )
    return counts.select(
        "context",
        (F.col("mentions") / F.greatest("mentions", "count")).alias("specificity"),
    )


def _find_seeds(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the `kind` of each `value` that is a strict match or follows a cue in enough of its distinct uses."""
    kind = (
        F.when(F.col("kind") != _UNKNOWN_KIND, F.col("kind"))
        .otherwise(F.col("cued_as"))
        .alias("kind")
    )
    uses = mentions.select("value", "contexts", kind).distinct().groupBy("value")
    values = uses.agg(
        F.max("kind").alias("kind"), (F.count("kind") / F.count("*")).alias("share")
    )
    seeds = values.filter(F.isnotnull("kind") & (F.col("share") >= config.min_share))
    return seeds.select("value", "kind", F.lit(1.0).alias("confidence"))


def _bootstrap_pii_values(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `confidence` of each `value` that is a seed or is inferred from trusted contexts.

    Computing specificity requires a full corpus scan, so it is done once per context, and only when that context votes.
    """
    uses = (
        mentions.groupBy("contexts", "value")
        .count()
        .withColumn("context", F.explode("contexts"))
    )
    graph = checkpoint_and_release_shuffle(
        uses.groupBy("context", "value").agg(
            F.count("*").alias("uses"), F.sum("count").alias("mentions")
        )
    )
    required_uses = graph.groupBy("value").agg(
        (F.sum("uses") * config.min_share).alias("needed")
    )
    per_context = graph.groupBy("context").agg(F.sum("mentions").alias("mentions"))
    shape_mismatches = (
        (F.col("kind") == kind) & ~F.col("value").rlike(shape)
        for kind, shape in SHAPE_PATTERNS.items()
    )
    has_valid_shape = ~reduce(or_, shape_mismatches)
    confidence = F.round(1 - F.product(1 - F.col("confidence")), 9).alias("confidence")

    specificities = create_small_df(
        docs.sparkSession, [], "context string, specificity double"
    )
    with relay(docs.sparkSession) as checkpoint_values, relay(
        docs.sparkSession
    ) as checkpoint_specificities:
        known_values = checkpoint_values(_find_seeds(mentions, config))
        for _ in count() if config.passes is None else range(config.passes):
            unlabelled_edges = lookup_join(graph, known_values, ["value"], "left_anti")
            votes = lookup_join(
                unlabelled_edges,
                _select_trusted_contexts(graph, known_values, config),
                ["context"],
                "inner",
            )
            votes = checkpoint_and_release_shuffle(votes.filter(has_valid_shape))
            if votes.isEmpty():
                break
            new_contexts = (
                votes.select("context")
                .distinct()
                .join(specificities, "context", "left_anti")
            )
            new_contexts = checkpoint_and_release_shuffle(
                new_contexts.join(per_context, "context")
            )
            if not new_contexts.isEmpty():
                specificities = checkpoint_specificities(
                    specificities.union(_compute_specificity(docs, new_contexts))
                )
            specific_contexts = specificities.filter(
                F.col("specificity") >= config.min_specificity
            )
            per_kind = lookup_join(
                votes, specific_contexts, ["context"], "left_semi"
            ).groupBy("value", "kind")
            per_kind = per_kind.agg(confidence, F.sum("uses").alias("uses")).join(
                required_uses, "value"
            )
            best = (
                per_kind.filter("uses >= needed")
                .groupBy("value")
                .agg(F.max(F.struct("confidence", "kind")))
            )
            new_values = checkpoint_and_release_shuffle(
                best.toDF("value", "best").select(
                    "value", "best.kind", "best.confidence"
                )
            )
            if new_values.isEmpty():
                break
            known_values = checkpoint_values(known_values.union(new_values))
        else:
            logger.warning(
                "The search for personal data was ended after %d passes and may find more",
                config.passes,
            )
        return checkpoint_and_release_shuffle(known_values)


def _find_pii_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = checkpoint_and_release_shuffle(_extract_mentions(docs, config.cues))
    is_strict = F.col("kind") != _UNKNOWN_KIND
    is_confirmed = is_strict | F.isnotnull("cued_as")
    kind = F.when(is_strict, F.col("kind")).otherwise(F.col("cued_as"))
    confirmed = mentions.filter(is_confirmed).withColumns(
        {"kind": kind, "confidence": F.lit(1.0), "learned": ~is_strict}
    )
    candidates = (
        mentions.filter(~is_confirmed).drop("kind").withColumn("learned", F.lit(True))
    )
    return confirmed.unionByName(
        lookup_join(
            candidates,
            _bootstrap_pii_values(docs, mentions, config),
            ["value"],
            "inner",
        )
    )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add `personal_spans`: the `kind`, `start`, `end`, `learned` and `confidence` of every detected PII span.

    Offsets are in code points and `end` is exclusive. Spans are ordered by kind (`PII_KINDS` first), then by start.
    Strict matches of one kind are leftmost and non-overlapping, and a match that fails validation is dropped entirely;
    different kinds may overlap. A learned identifier is marked wherever it occurs outside strict matches. Ties
    between kinds go to the last one alphabetically.

    Null and empty texts have no spans. Duplicate rows get the same spans and do not increase confidence. Texts are
    never truncated, an existing `personal_spans` column is replaced, and empty input produces empty output.
    """
    kind_order = F.array_position(F.lit([*PII_KINDS, *config.cues]), F.col("kind"))
    span = F.struct("kind", "start", "end", "learned", "confidence")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_order, span.alias("span")))
    )["span"]
    per_document = checkpoint_and_release_shuffle(
        _find_pii_spans(docs, config)
        .groupBy(*KEY_COLUMNS)
        .agg(sorted_spans.alias("personal_spans"))
    )
    return join_on_document_key(docs, per_document).withColumn(
        "personal_spans", F.coalesce("personal_spans", F.array())
    )


def _replace_spans_with_tags(redactions: Column) -> Column:
    """Apply `redactions` to the text. It is read in blocks because the cost of a substring grows with its offset."""

    def rebuild_text(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            block_indices = F.sequence(
                *(F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
            )
            block_text = F.concat_ws(
                "", F.transform(block_indices, lambda index: F.get(blocks, index))
            )
            return F.substring(
                block_text,
                (start % _BLOCK_CHARS + 1).cast("int"),
                (end - start).cast("int"),
            )

        parts = F.transform(
            redactions["spans"],
            lambda span: F.concat(
                slice_text(span["resume"], span["start"]), span["tag"]
            ),
        )
        return F.concat_ws("", parts, slice_text(redactions["end"], F.length("text")))

    return let(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        rebuild_text,
    )


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace the spans that `find_personal_data` detects in `text` with tags such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's tag. All rows and other text, including nulls, are preserved.
    """
    preceding_rows = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_pii_spans(docs, config).withColumn(
        "resume", F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
    )
    redaction = F.struct(
        "start", "resume", F.format_string("[%s]", F.upper("kind")).alias("tag")
    )
    merged_spans = F.sort_array(
        F.collect_list(F.when(F.col("start") >= F.col("resume"), redaction))
    )
    temp_column = unused_column_name(docs, "cuts")
    redactions = checkpoint_and_release_shuffle(
        spans.groupBy(*KEY_COLUMNS).agg(
            F.struct(merged_spans.alias("spans"), F.max("end").alias("end")).alias(
                temp_column
            )
        )
    )
    text = F.when(F.col(temp_column).isNull(), F.col("text")).otherwise(
        _replace_spans_with_tags(F.col(temp_column))
    )
    return (
        join_on_document_key(docs, redactions)
        .withColumn("text", text)
        .drop(temp_column)
    )
