"""Detect license notices using only built-in Spark expressions.

Two matching methods are combined. A *phrase* must match word for word. A *template* may be rewrapped, recased,
commented out or slightly reworded: texts are split into overlapping blocks, and a containment join finds every
block that has enough of the template's tokens. Tokens are word bigrams, because the individual words of a notice
tend to occur in any long passage.
"""

from collections.abc import Mapping
from itertools import pairwise
from re import findall
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.containment import containment_join
from matchloom.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    document_key,
    let,
    text_or_empty,
)
from matchloom.llm.license_texts import PHRASES, TEMPLATES
from matchloom.llm.steps import checkpoint_and_release_shuffle

MIN_CONTAINMENT = 0.8

# A run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OUTPUT_COLUMNS = (
    "n_words",
    "phrase_hits",
    "template_hits",
    "licenses",
    "license_score",
)


def _tokenize_string(text: str) -> list[str]:
    return findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _tokenize_text_column() -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def block_stride(templates: Mapping[str, str]) -> int:
    """Return the stride, in words, between consecutive blocks. Each block is two strides long.

    Any passage up to twice as long as the longest template is therefore fully contained in some block.
    """
    return 2 * max(
        (len(_tokenize_string(template)) for template in templates), default=1
    )


def match_templates(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per document key, block and template that the block contains.

    A block is identified by `word`, the 0-based index of its first word, and holds the bigrams that start in it.
    `containment` is the fraction of the template's bigrams found in the block. Templates must have at least two words.
    """
    stride = block_stride(templates)

    def build_bigrams(words: Column) -> Column:
        return F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )

    tokens = docs.select(
        *document_key(), let(_tokenize_text_column(), build_bigrams).alias("tokens")
    )
    # posexplode_outer stops the optimizer from tokenizing each text a second time just to filter out empty ones.
    exploded_tokens = tokens.select(
        *KEY_COLUMNS, F.posexplode_outer("tokens").alias("at", "token")
    )
    block_start = (F.col("at") - F.col("at") % stride).cast("long")
    overlapping_starts = F.sequence(
        F.greatest(block_start - stride, F.lit(0)), block_start, F.lit(stride)
    )
    block_tokens = exploded_tokens.select(
        *KEY_COLUMNS, F.explode(overlapping_starts).alias("word"), "token"
    )

    template_bigrams = [
        list(map(" ".join, pairwise(_tokenize_string(template))))
        for template in templates
    ]
    label = F.lit(list(templates.values())).cast("array<string>")[F.col("template")]
    return containment_join(block_tokens, template_bigrams, min_containment).select(
        *KEY_COLUMNS, "word", label.alias("label"), "containment"
    )


def _find_phrase_hits(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized_phrases = [
        (_tokenize_string(phrase), label) for phrase, label in phrases.items()
    ]
    if not tokenized_phrases or not all(
        phrase_words for phrase_words, _ in tokenized_phrases
    ):
        raise ValueError("Give at least one phrase, and a word in each")

    def find_hits_at(position: Column) -> Column:
        def match_phrase(phrase_words: list[str], label: str) -> Column:
            hit = F.struct(
                position.cast("long").alias("word"), F.lit(label).alias("label")
            )
            return F.when(
                F.slice(words, position + 1, len(phrase_words)) == F.lit(phrase_words),
                hit,
            )

        return F.array_compact(
            F.array(*(match_phrase(*phrase) for phrase in tokenized_phrases))
        )

    first_words = sorted({phrase_words[0] for phrase_words, _ in tokenized_phrases})
    candidate_positions = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
    )
    return F.flatten(F.transform(candidate_positions, find_hits_at))


def distinct_labels(*hit_columns: str) -> Column:
    """Return the sorted, distinct labels across `hit_columns`."""
    return F.sort_array(
        F.array_distinct(F.concat(*(F.col(name)["label"] for name in hit_columns)))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Detect the licenses that each document names or quotes. `phrases` and `templates` map search text to labels.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Adds these columns:

    - `n_words`: the word count
    - `phrase_hits`: the starting `word` index and `label` of every phrase match, ordered by position
    - `template_hits`: the `word`, `label` and `containment` of every row of `match_templates`, sorted by those fields
    - `licenses`: the sorted, distinct labels from both hit columns
    - `license_score`: the highest containment; 1 if any phrase matches, and 0 if there are no hits

    Texts are never truncated, and null or empty texts have no words and no hits. All ties are kept: a passage may
    match several labels, and is reported for both blocks that contain it. Duplicate rows get the same result, and
    ids may be null or duplicated. The added columns replace existing columns of the same name, and empty input
    produces empty output.
    """
    hit = F.struct("word", "label", "containment")
    matches_by_doc = match_templates(docs, templates, min_containment).groupBy(
        *KEY_COLUMNS
    )
    template_hits = checkpoint_and_release_shuffle(
        matches_by_doc.agg(F.sort_array(F.collect_list(hit)).alias("template_hits"))
    )

    def scan_phrases(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_hits(words, phrases).alias("phrase_hits"),
        )

    scanned_docs = join_on_document_key(
        docs.drop(*_OUTPUT_COLUMNS).select(
            "*", F.inline(F.transform(F.array(_tokenize_text_column()), scan_phrases))
        ),
        template_hits,
    )
    scanned_docs = scanned_docs.withColumn(
        "template_hits", F.coalesce("template_hits", F.array())
    )
    score = F.greatest(
        (F.size("phrase_hits") > 0).cast("double"),
        F.array_max("template_hits.containment"),
    )
    return scanned_docs.withColumns(
        {
            "licenses": distinct_labels("phrase_hits", "template_hits"),
            "license_score": score,
        }
    )
