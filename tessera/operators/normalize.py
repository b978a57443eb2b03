"""Normal forms of multi-valued fields, flags and nested feedback lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import flag_or_null, flag_yes, split_multivalued


def explode_multivalued(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    """One row per distinct (key, piece) of a text holding several names joined by , ; or /."""
    out = out or col
    return df.select(key, F.explode(split_multivalued(col)).alias(out)).distinct()


def normalize_subtype_flags(df: DataFrame, cols) -> DataFrame:
    """Replace each text flag in ``cols`` by a boolean; NULL stays NULL."""
    return df.select(*[flag_or_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def extra_kind(social, brk) -> F.Column:
    """both, social, break or neither; a NULL flag counts as not yes."""
    s = F.coalesce(social, F.lit(False))
    b = F.coalesce(brk, F.lit(False))
    return F.when(s & b, "both").when(s, "social").when(b, "break").otherwise("neither")


def flag_spellings(df: DataFrame, cols) -> DataFrame:
    """Every raw spelling of each flag column with its reading and number of rows."""
    unpivoted = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])).alias("x")
    ).select("x.*")
    return (
        unpivoted.groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "raw_value", flag_or_null("raw_value").alias("normalized"), "rows")
    )


def flatten_list(df: DataFrame, key: str, col: str) -> DataFrame:
    """One row per element of a list column with its 1-based position; NULL and empty lists give none."""
    return df.select(key, F.posexplode(col).alias("pos", "e")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), "e.*"
    )


__all__ = ["explode_multivalued", "normalize_subtype_flags", "extra_kind", "flag_spellings", "flatten_list", "flag_yes"]
