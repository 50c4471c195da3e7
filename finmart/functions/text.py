"""Normalization of labels, sheet names and column names."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

# Unicode whitespace and the four ASCII separators. Spark's built-in trim only removes spaces.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Strings that spreadsheet and statistics tools write for a missing value.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps each character that decomposes into an ASCII letter and combining marks to that letter.
# Spark has no Unicode normalization, and only these decompositions affect [a-z0-9] names.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x2200))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}
_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]+"


def trim_text(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(
        text, f"(?s)^[{_WHITESPACE_CHARS}]*+(.*[^{_WHITESPACE_CHARS}])?", 1
    )


def clean_label(text: Column) -> Column:
    """Trim and lowercase, preserving accents and inner spaces; blank text becomes ``''``."""
    # Fast path: most labels start and end with a visible ASCII character, so comparing two bytes
    # avoids running the regex.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return lower(when(is_trimmed, text).otherwise(trim_text(text)))


def standard_name(text: Column) -> Column:
    """Unaccented snake_case, so that ``Data Competência`` matches ``DATA_COMPETENCIA``."""
    unaccented = regexp_replace(_strip_accents(text), r"\p{M}", "")
    return btrim(
        regexp_replace(lower(unaccented), _NON_ALPHANUMERIC_PATTERN, "_"), lit("_")
    )


def standardize_field_name(name: str) -> str:
    """Apply the :func:`standard_name` rules to a schema field name instead of column values."""
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", unaccented.lower()).strip("_")


def normalize_label(label: Column) -> Column:
    """Strip accents and non-alphanumeric characters from a cleaned label."""
    return regexp_replace(_strip_accents(label), _NON_ALPHANUMERIC_PATTERN, "")


def _strip_accents(text: Column) -> Column:
    return translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
