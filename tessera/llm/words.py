"""Word columns from built-in functions: ASCII letters lower-cased, digits and non-ASCII characters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_array(text: str) -> Column:
    """The words of a text in order, in their original case; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def lower_word(word: str | Column) -> Column:
    """A word with A-Z lower-cased and all other letters as they are."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))
