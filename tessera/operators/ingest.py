"""Guarded ingest: judge each incoming row by an ordered list of rules, keep one row per key.

A row is rejected with the first rule it fails; rows that fail a row rule never block
another row.  Reference checks join the batch to the parent's distinct keys, so a parent key
held by a huge share of the batch is one build-side row and the probe side can be split by
adaptive skew handling.  Key conflicts are settled by an aggregation that is combined
map-side (``min`` of an ordering struct), never by collecting a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text_length
from tessera.session import checkpoint_dir

RULE = "rule"


def with_parent_flag(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` names a row of ``parent`` (NULL names none)."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.join(keys.withColumn(flag, F.lit(True)), column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_failing(df: DataFrame, failures: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``rule``: the name of the first failure predicate that holds, NULL when none does.

    A predicate that evaluates to NULL does not fail.
    """
    rule = F.lit(None).cast("string")
    for name, failed in reversed(list(failures)):
        rule = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(rule)
    return df.withColumn(RULE, rule)


def keep_first(valid: DataFrame, key: Sequence[str], order: Sequence[str], nulls_last: bool = True) -> tuple[DataFrame, DataFrame]:
    """One row per key: the row first in ``order``; the rest, repeats included, are rejected.

    ``order`` must cover every non-key column, so the winner is a whole row and exact
    repeats of it leave one copy.  Returns (accepted, rejected) with ``valid``'s columns.
    The winner and row count per key come from one aggregation combined map-side; only the
    rows of keys seen more than once are compared again, so the costly multiset difference
    runs over the repeated keys alone.
    """
    key = list(key)
    rest = [c for c in valid.columns if c not in key]
    missing = set(rest) - set(order)
    if missing:
        raise ValueError(f"order must cover {sorted(missing)}")
    parts = []
    for c in order:
        if nulls_last:
            parts.append(F.col(c).isNull().alias(f"_null_{c}"))
        parts.append(F.col(c).alias(c))
    if parts:
        per_key = valid.groupBy(*key).agg(F.min(F.struct(*parts)).alias("_w"), F.count(F.lit(1)).alias("_n"))
        winners = per_key.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order], "_n")
    else:
        winners = valid.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    accepted = winners.select(*valid.columns)
    repeated = winners.filter(F.col("_n") > 1).select(*valid.columns)
    rejected = valid.join(repeated.select(*key), key, "left_semi").exceptAll(repeated)
    return accepted, rejected


def split_by_rule(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with no failed rule without the ``rule`` column, rows with one)."""
    return judged.filter(F.col(RULE).isNull()).drop(RULE), judged.filter(F.col(RULE).isNotNull())


_TIME = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"


def typed_time(c) -> Column:
    """``H:MM``, ``HH:MM``, ``H:MM:SS`` or ``HH:MM:SS`` (spaces trimmed) as ``HH:mm:ss``; NULL otherwise.

    Hours run 0-23, minutes and seconds 0-59, seconds default to 00.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    ok = t.rlike(_TIME)
    h = F.regexp_extract(t, _TIME, 1).cast("int")
    m = F.regexp_extract(t, _TIME, 2).cast("int")
    s_text = F.regexp_extract(t, _TIME, 4)
    s = F.when(s_text == "", F.lit(0)).otherwise(s_text.cast("int"))
    in_range = (h <= 23) & (m <= 59) & (s <= 59)
    formatted = F.format_string("%02d:%02d:%02d", h, m, s)
    return F.when(ok & in_range, formatted)


def guard_table(
    df: DataFrame,
    key: Sequence[str],
    required: Sequence[str] = (),
    limits: Sequence[tuple[str, int]] = (),
    checks: Sequence[tuple[str, Column]] = (),
    parents: Sequence[tuple[str, DataFrame, str]] = (),
    unique: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Judge every row of a table; returns (accepted rows, rejected rows with ``rule``).

    Rules in order: ``not_null`` on ``required``; ``max_length`` on ``limits``; each named
    check of ``checks`` (a predicate that holds for a bad row); ``foreign_key`` when a
    (column, parent, parent column) of ``parents`` names no parent row; ``primary_key`` for
    every row of a key but the first (by the other columns, NULLs last); ``unique`` for every
    row sharing all of ``unique`` (no part NULL) with a row of smaller key.
    """
    failures: list[tuple[str, Column]] = []
    if required:
        failures.append(("not_null", _any([F.col(c).isNull() for c in required])))
    if limits:
        failures.append(("max_length", _any([text_length(c) > n for c, n in limits])))
    failures.extend(checks)
    flagged = df
    missing = []
    for i, (column, parent, parent_column) in enumerate(parents):
        flag = f"_parent_{i}"
        flagged = with_parent_flag(flagged, column, parent, parent_column, flag)
        missing.append(F.col(column).isNotNull() & ~F.col(flag))
    if missing:
        failures.append(("foreign_key", _any(missing)))
    checkpoint_dir(df.sparkSession)
    judged = first_failing(flagged, failures).select(*df.columns, RULE).checkpoint()
    valid, failed = split_by_rule(judged)
    accepted, repeats = keep_first(valid, key, [c for c in df.columns if c not in key])
    failed = failed.unionByName(repeats.withColumn(RULE, F.lit("primary_key")))
    if unique:
        complete = accepted.dropna(subset=list(unique))
        first = complete.groupBy(*unique).agg(F.min(F.struct(*key)).alias("_first"))
        marked = accepted.join(first, list(unique), "left").withColumn(
            "_dup", F.coalesce(F.struct(*key) != F.col("_first"), F.lit(False))
        )
        failed = failed.unionByName(marked.filter("_dup").select(*df.columns).withColumn(RULE, F.lit("unique")))
        accepted = marked.filter(~F.col("_dup")).select(*df.columns)
    return accepted, failed


def _any(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out
