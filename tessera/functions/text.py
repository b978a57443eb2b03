"""Text expressions: Unicode normalization, declared lengths, multi-valued fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a multi-valued sponsor or funder text: comma, semicolon and slash.
MULTIVALUE_SEPARATORS = "[,;/]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c) -> Column:
    """Unicode NFC form of a string column, NULL kept.

    Spark has no normalization function, but it ships ICU4J for its collations; calling its
    static composer through ``reflect`` keeps the work in the executors' JVM.
    """
    c = _col(c)
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(False)
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(composed)


def folded_text(c) -> Column:
    """Text compared without regard to Unicode form, padding spaces or case."""
    return F.lower(F.trim(nfc(c)))


def text_length(c) -> Column:
    """Length in code points once trailing spaces are removed; leading spaces count."""
    return F.length(F.rtrim(_col(c)))


def split_multivalued(c) -> Column:
    """Distinct non-empty trimmed pieces of a text split on comma, semicolon and slash.

    Pieces keep case and Unicode form; NULL text gives an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), MULTIVALUE_SEPARATORS), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
