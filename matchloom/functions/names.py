"""Name normalization and transliteration for matching names across providers."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.reuse import reusable

# ASCII replacements for Latin letters that Unicode does not decompose into a base letter and an accent.
_SPECIAL_LETTERS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ł": "l",
    "þ": "th",
    "ı": "i",
}
# ASCII replacements for the en dash, curly quotes and no-break spaces.
_TYPOGRAPHY = {
    "–": "-",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "\u00a0": " ",
    "\u202f": " ",
}
# Transliteration tables as (source letters, Latin equivalents). Ukrainian and Serbian only extend Russian.
ALPHABETS = {
    "russian": (
        "а б в г д е ё ж з и й к л м н о п р с т у ф х ц ч ш щ ъ ы ь э ю я",
        "a b v g d e io zh z i i k l m n o p r s t u f kh ts ch sh shch ' y ' e iu ia",
    ),
    "ukrainian": ("ґ є і ї", "g ie i i"),
    "serbian": ("ђ ј љ њ ћ џ", "d j lj nj c dz"),
    "greek": (
        "α ά β γ δ ε έ ζ η ή θ ι ί ϊ ΐ κ λ μ ν ξ ο ό π ρ σ ς τ υ ύ ϋ ΰ φ χ ψ ω ώ",
        "a a v g d e e z i i th i i i i k l m n x o o p r s s t y y y y f ch ps o o",
    ),
}
DEFAULT_ALPHABETS = ("russian",)
# The Unicode blocks that contain accented Latin letters.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
# The ideographic space, U+3000, is the highest whitespace code point in Unicode.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _build_single_char_replacements() -> dict[str, str]:
    """Build the map of single-character replacements used to normalize lowercase names."""
    replacements = {
        letter: folded
        for letter, folded in _SPECIAL_LETTERS.items()
        if len(folded) == 1
    }
    for letter in map(chr, chain(*_LATIN_BLOCKS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base != letter:
            replacements[letter] = replacements.get(base, base)
    return replacements | _TYPOGRAPHY


_SINGLE_CHAR_REPLACEMENTS = _build_single_char_replacements()


def _lower_and_strip(column: str, non_ascii_expr: Column) -> Column:
    """Lowercase and trim a name. Most names are ASCII and skip the more expensive `non_ascii_expr`."""
    ascii_whitespace = "".join(filter(str.isascii, _WHITE_SPACE))
    fast_path = F.when(
        F.octet_length(column) == F.length(column),
        F.btrim(F.lower(column), F.lit(ascii_whitespace)),
    )
    return fast_path.otherwise(F.btrim(non_ascii_expr, F.lit(_WHITE_SPACE)))


@reusable
def fold_name(column: str) -> Column:
    """Lowercase and trim a name, strip accents and convert typographic punctuation to ASCII.

    Prefixes and inner spaces are preserved, and other scripts are not transliterated.
    """
    folded = F.translate(
        F.lower(column),
        "".join(_SINGLE_CHAR_REPLACEMENTS),
        "".join(_SINGLE_CHAR_REPLACEMENTS.values()),
    )
    folded = F.regexp_replace(folded, r"\p{M}+", "")
    for letter, replacement in _SPECIAL_LETTERS.items():
        if letter not in _SINGLE_CHAR_REPLACEMENTS:
            folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    return _lower_and_strip(column, folded)


@reusable
def latin_name(column: str, alphabets: tuple[str, ...] = DEFAULT_ALPHABETS) -> Column:
    """Apply `fold_name` and transliterate the selected `ALPHABETS` to Latin, so names match across scripts."""
    char_map = dict(
        chain.from_iterable(
            zip(*map(str.split, ALPHABETS[alphabet]), strict=True)
            for alphabet in alphabets
        )
    )
    single_char_map = {
        letter: replacement
        for letter, replacement in char_map.items()
        if len(replacement) == 1
    }
    transliterated = F.translate(
        fold_name(column), "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter in sorted(char_map.keys() - single_char_map.keys()):
        transliterated = F.replace(
            transliterated, F.lit(letter), F.lit(char_map[letter])
        )
    return transliterated


@reusable
def player_key(column: str) -> Column:
    """Lowercase and trim a player's name to build an accent-sensitive key."""
    return _lower_and_strip(column, F.lower(column))
