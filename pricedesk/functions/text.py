"""Normalization of search terms, product names and URLs."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    expr,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
)

# Characters removed during cleaning: everything except A-Z, digits, space and double quote.
DISALLOWED_CHARS_PATTERN = '[^A-Z0-9 "]+'

# Accents encoded as separate code points from their base letter.
COMBINING_MARKS_PATTERN = r"\p{InCombiningDiacriticalMarks}+"

# No code point beyond the Angstrom sign decomposes canonically into a basic Latin letter.
_MAX_DECOMPOSABLE_CODE_POINT = 0x212B


@cache
def letter_folding() -> tuple[str, str]:
    """Return ``translate`` arguments that map letters based on a-z or A-Z to plain uppercase."""
    letters = (chr(code) for code in range(_MAX_DECOMPOSABLE_CODE_POINT + 1))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    latin_bases = {
        letter: base for letter, base in bases.items() if base in string.ascii_letters
    }
    return "".join(latin_bases), "".join(latin_bases.values()).upper()


@cache
def accent_folding() -> tuple[str, str]:
    """Return ``translate`` arguments that unaccent Latin, Greek and Cyrillic, preserving case."""
    letters = (chr(code) for code in range(_MAX_DECOMPOSABLE_CODE_POINT + 1))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    accented = {
        letter: base
        for letter, base in bases.items()
        if letter != base != base.swapcase()
    }
    return "".join(accented), "".join(accented.values())


def strip_accents(text: Column | str) -> Column:
    """Remove precomposed and combining accents, leaving the text otherwise unchanged."""
    return regexp_replace(
        translate(text, *accent_folding()), COMBINING_MARKS_PATTERN, ""
    )


def clean_text(text: Column | str) -> Column:
    """Trim, strip accents, upper-case and drop symbols: ``' Piña 1.5l!'`` gives ``'PINA 15L'``."""
    return regexp_replace(
        translate(trim(text), *letter_folding()), DISALLOWED_CHARS_PATTERN, ""
    )


def word_set(text: Column | str) -> Column:
    """Return the distinct words of the cleaned text as a sorted array."""
    return sort_array(array_distinct(array_remove(split(clean_text(text), " "), "")))


def strip_trailing_slashes(column: str) -> Column:
    """Remove all trailing slashes from the URL in ``column``."""
    return expr(f"trim(TRAILING '/' FROM {column})")


def normalize_url(column: str) -> Column:
    """Normalize a manually entered URL by trimming surrounding spaces, then trailing slashes."""
    return expr(f"trim(TRAILING '/' FROM trim({column}))")
