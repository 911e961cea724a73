"""Cleaning, normalising and splitting of names, titles and tags."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that platforms use inconsistently in titles, artist names and album names.
NAME_PUNCTUATION = '()"-'

# Unicode whitespace, plus the four ASCII separator control characters.
_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# Matches anything except letters, numbers, underscores, whitespace and sentence punctuation. Excluding
# letters first short-circuits the remaining checks for most characters.
_SYMBOL = rf"[\P{{L}}&&[^\p{{N}}_{_WHITE_SPACE}.,!?\-]]"

# Maps lowercase accented Latin letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def normalize_name(
    name: Column | str, *, strip: bool = True, trim: bool = True
) -> Column:
    """Lowercase a name so that it can be matched across platforms.

    ``strip`` removes ``NAME_PUNCTUATION``; ``trim`` then removes leading and trailing spaces. Tabs and inner
    spaces are preserved.
    """
    result = F.lower(name)
    if strip:
        # ``replace`` operates on UTF-8 bytes, so it is faster than ``translate`` or a regular expression.
        for char in NAME_PUNCTUATION:
            result = F.replace(result, F.lit(char))
    return F.trim(result) if trim else result


def clean_text(text: Column | str) -> Column:
    """Remove emoji and symbols, collapse whitespace and trim. Case is preserved."""
    without_symbols = F.regexp_replace(text, _SYMBOL, "")
    return F.trim(F.regexp_replace(without_symbols, f"[{_WHITE_SPACE}]+", " "))


def words(text: Column | str) -> Column:
    """Tokenise text into maximal sequences of Unicode letters and numbers, preserving order."""
    # Splitting on the pattern directly would recompile it for every row.
    return F.array_remove(
        F.split(F.regexp_replace(text, r"[\P{L}&&\P{N}&&[^ ]]", " "), " "), ""
    )


def spelling_key(name: Column | str) -> Column:
    """Build a match key for spelling variants of a name: lowercase letters and numbers, without accents."""
    alphanumeric = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "")
    return F.translate(
        alphanumeric, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def join_tags(tags: Column | str) -> Column:
    """Join non-null tags into a comma-separated string for storage. Returns ``''`` if there are none."""
    return F.concat_ws(",", tags)


def split_tags(tags: Column | str) -> Column:
    """Split a comma-separated string into distinct, lowercase, trimmed, non-empty tags."""
    normalized_tags = F.transform(F.split(tags, ","), lambda tag: F.trim(F.lower(tag)))
    return F.array_remove(F.array_distinct(normalized_tags), "")


def first_artist(artists: Column | str) -> Column:
    """Return the name of the first credited artist, or null if there is none."""
    return F.get(artists, 0)["name"]
