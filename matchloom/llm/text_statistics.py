"""Counts that describe a text's form, as built-in expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.documents import WORD_PATTERN, let, text_or_empty, split_words

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_REPEAT_WINDOW = 3


def _filter_duplicate_entries(
    entries: Column, value_of: Callable[[Column], Column]
) -> Column:
    """The entries whose value another one has too. Entries must sort by their value first."""

    def beside_an_equal(ordered: Column) -> Column:
        def is_shared(entry: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (value_of(entry) == value_of(before)) | (
                value_of(entry) == value_of(after)
            )

        return F.filter(ordered, is_shared)

    return let(F.sort_array(entries), beside_an_equal)


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that the text has twice or more.

    Sorting numbers is far cheaper than sorting words. So windows are first sorted as a hash with the start in
    its low bits, and only those that share a hash are then sorted and compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [all_words[start + step] for step in range(_REPEAT_WINDOW)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start)

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    by_hash = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - _REPEAT_WINDOW), hashed
    )
    suspects = _filter_duplicate_entries(by_hash, lambda entry: F.shiftright(entry, 32))
    by_words = F.transform(
        suspects, lambda entry: spelled(entry.bitwiseAND(2**31 - 1).cast("int"))
    )
    starts = _filter_duplicate_entries(by_words, lambda entry: entry["words"])["start"]
    covered = F.flatten(
        F.transform(
            starts, lambda start: F.sequence(start, start + (_REPEAT_WINDOW - 1))
        )
    )
    return F.when(
        F.size(all_words) > _REPEAT_WINDOW, F.size(F.array_distinct(covered))
    ).otherwise(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of each whole text, as longs. They are all 0 for a null or empty text.

    - `n_words`, and `word_chars`, the code points in words
    - `n_repeat_words`: words in windows of three that occur twice or more in the text, the first time included
    - `n_lines` that hold a word, and `n_dup_lines` of them that equal an earlier line
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` (A-Z), `n_digits` and `n_punctuation` (any of `.,;:!?`)
    """
    text = text_or_empty()

    def characters(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def counts(all_words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": characters("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": F.size(lines),
            "n_capitals": characters("[A-Z]"),
            "n_digits": characters("[0-9]"),
            "n_punctuation": characters("[.,;:!?]"),
        }
        return F.struct(*(values[name].cast("long").alias(name) for name in STATISTICS))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # As the output of a generator the counts are computed once, whatever is filtered or selected later.
    return docs.drop(*STATISTICS).select(
        "*", F.inline(F.zip_with(F.array(split_words(text)), F.array(lines), counts))
    )
