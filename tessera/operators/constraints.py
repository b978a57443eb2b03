"""Declarative constraints checked over whole tables.

A CHECK fails only when its predicate is false, so NULL passes every check except NOT NULL.
Each table is scanned once per check family: the failed columns of a row are gathered into
an array and exploded, then counted with a partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import row_key, text_length


def _exploded(df: DataFrame, key: Sequence[str], items: list[Column], table: str) -> DataFrame:
    """Explode an array of per-column findings, dropping the NULL (passing) entries."""
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (
        df.select(row_key(key).alias("row_key"), F.explode(found).alias("f"))
        .select(F.lit(table).alias("table_name"), "row_key", "f.*")
    )


def check_not_null(df: DataFrame, table: str, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per (row key, required column) holding NULL, with how many rows of that key do.

    An empty or blank string is not NULL.
    """
    items = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in cols]
    return (
        _exploded(df, key, items, table)
        .groupBy("table_name", "row_key", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_max_length(df: DataFrame, table: str, key: Sequence[str], limits: Mapping[str, int] | Sequence) -> DataFrame:
    """Text values longer than their limit, counted in code points without trailing spaces."""
    pairs = list(limits.items()) if isinstance(limits, Mapping) else list(limits)
    items = []
    for c, n in pairs:
        length = text_length(c)
        items.append(
            F.when(
                length > F.lit(n),
                F.struct(F.lit(c).alias("column_name"), length.cast("int").alias("length"), F.lit(n).alias("limit_chars")),
            )
        )
    return (
        _exploded(df, key, items, table)
        .groupBy("table_name", "row_key", "column_name", "limit_chars")
        .agg(F.max("length").alias("length"), F.count(F.lit(1)).alias("rows"))
        .select("table_name", "row_key", "column_name", "length", "limit_chars", "rows")
    )


def check_range(df: DataFrame, table: str, key: Sequence[str], rules: Sequence[tuple[str, str, int | None, int | None]]) -> DataFrame:
    """Values outside ``[lo, hi]`` (either bound open when None); one row per row and failed rule.

    ``rules`` holds (column, rule name, lo, hi).  NULL passes.
    """
    items = []
    for c, rule, lo, hi in rules:
        v = F.col(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < F.lit(lo))
        if hi is not None:
            bad = bad | (v > F.lit(hi))
        items.append(F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(rule).alias("rule"), v.cast("bigint").alias("value"))))
    return _exploded(df, key, items, table).select("table_name", "row_key", "rule", "value")


def check_not_future(df: DataFrame, col: str, as_of: str) -> DataFrame:
    """Rows whose date lies after ``as_of``; the day itself and NULL pass."""
    return df.filter(F.col(col) > F.lit(as_of).cast("date"))


def check_domain(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is outside ``values``, compared exactly; NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_primary_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with how many; identical whole rows count too."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), row_key(key).alias("row_key"), "rows")
    )


def check_unique(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Rows sharing all of ``cols`` (compared exactly) with another row; a NULL part never collides.

    Returns ``id_col``, ``first_<id_col>`` (smallest id of the group) and ``group_size``.
    Groups are found with a partial aggregation and joined back, so one crowded value does
    not pull its rows into a single window.
    """
    complete = df.dropna(subset=list(cols))
    groups = (
        complete.groupBy(*cols)
        .agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return complete.select(id_col, *cols).join(groups, list(cols)).select(id_col, "first_id", "group_size")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child reference values naming no parent row, with the number of child rows naming each.

    Child values are counted before the anti join, so a value named by millions of rows is a
    single row by the time it is shuffled.
    """
    counted = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return counted.join(keys, column, "left_anti").withColumnRenamed(column, "missing_id")


def check_multiplicity(parent: DataFrame, parent_key: str, child: DataFrame, child_column: str) -> DataFrame:
    """Parent keys that no child row names (a lower bound of one child)."""
    named = child.select(F.col(child_column).alias(parent_key)).filter(F.col(parent_key).isNotNull())
    return parent.select(parent_key).join(named, parent_key, "left_anti")
