"""Referential actions on delete and update, over a graph of foreign keys.

Every requested key is judged as one statement against the unchanged tables: it succeeds as
a whole or is blocked as a whole.  The closure of rows a delete would reach is computed by
joining down the foreign-key graph while carrying the requested (root) key; a restricting
child anywhere in that closure blocks the root.  Nothing is deleted until the whole closure
and its blockers are known.

Results are keyed by root, so each root's blocker list holds at most one entry per table:
collecting it never gathers data that grows with the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.model import Model


@dataclass
class DeletePlan:
    """What deleting a set of root keys does.

    ``outcome`` has one row per root: ``root``, ``deleted``, ``blocked_by`` (sorted distinct
    table names) and ``removed_<table>`` counts of cascaded rows (0 when blocked).
    ``reached`` maps each cascaded table to its reference column and (root, that column) of the
    parent rows that would go.
    """

    table: str
    key: str
    outcome: DataFrame
    reached: dict[str, tuple[str, DataFrame]] = field(default_factory=dict)

    def remaining(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` (the table as stored) without the rows this delete removes."""
        if table == self.table:
            gone = self.outcome.filter("deleted").select(F.col("root").alias(self.key))
            return df.join(gone, self.key, "left_anti").select(df.columns)
        column, parents = self.reached[table]
        gone = parents.join(self.outcome.filter("deleted").select("root"), "root", "left_semi").select(column).distinct()
        return df.join(gone, column, "left_anti").select(df.columns)


def _sorted_names(col: str) -> F.Column:
    return F.array_sort(F.collect_set(col))


def delete_plan(model: Model, tables: dict[str, DataFrame], table: str, roots: DataFrame, key: str) -> DeletePlan:
    """Plan ``DELETE FROM table WHERE key IN roots`` with cascade and restrict actions.

    ``roots`` has the column ``key``.  Rows reached by cascade are carried per root; at each
    reached table, children that restrict deletion and name a reached row block the root.
    """
    roots = roots.select(F.col(key).alias("root")).distinct()
    blockers: list[DataFrame] = []
    reached: dict[str, tuple[str, DataFrame]] = {}
    counts: list[tuple[str, DataFrame]] = []

    # frontier: (root, columns of `current` that its children reference)
    frontier = [(table, roots.withColumn(key, F.col("root")))]
    while frontier:
        current, rows = frontier.pop(0)
        for ref in model.children(current):
            child = tables[ref.child]
            named = rows.select("root", F.col(ref.parent_column).alias(ref.column)).distinct()
            hit = child.join(named, ref.column)
            if ref.on_delete == "restrict":
                blockers.append(
                    child.select(ref.column).distinct().join(named, ref.column).select("root", F.lit(ref.child).alias("blocker"))
                )
            else:
                child_key = list(model.table(ref.child).key)
                cols = sorted(set(child_key) | {r.parent_column for r in model.children(ref.child)})
                reached_rows = hit.select("root", *cols)
                reached[ref.child] = (ref.column, named)
                counts.append((ref.child, hit.groupBy("root").agg(F.count(F.lit(1)).alias(f"removed_{ref.child}"))))
                frontier.append((ref.child, reached_rows))

    outcome = roots
    if blockers:
        blocked = reduce(DataFrame.unionByName, blockers).groupBy("root").agg(_sorted_names("blocker").alias("blocked_by"))
        outcome = outcome.join(blocked, "root", "left")
    else:
        outcome = outcome.withColumn("blocked_by", F.lit(None).cast("array<string>"))
    outcome = outcome.withColumn("blocked_by", F.coalesce("blocked_by", F.array().cast("array<string>")))
    outcome = outcome.withColumn("deleted", F.size("blocked_by") == 0)
    for name, cnt in counts:
        col = f"removed_{name}"
        outcome = outcome.join(cnt, "root", "left").withColumn(
            col, F.when(F.col("deleted"), F.coalesce(F.col(col), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        )
    return DeletePlan(table, key, outcome, reached)


@dataclass
class UpdatePlan:
    """What re-keying rows of one table does.

    ``outcome`` has one row per mapped key: ``old``, ``new``, ``updated``, ``blocked_by`` and
    ``rewritten_<table>`` counts for each child table that follows by cascade.
    """

    table: str
    key: str
    outcome: DataFrame
    cascades: list[tuple[str, str]]

    def applied(self) -> DataFrame:
        return self.outcome.filter("updated").select("old", "new")

    def rekeyed(self, df: DataFrame) -> DataFrame:
        """The table itself with updated keys."""
        return _rewrite(df, self.key, self.applied())

    def rewritten(self, child: str, df: DataFrame) -> DataFrame:
        """A cascading child with its references rewritten to the new keys."""
        column = dict(self.cascades)[child]
        return _rewrite(df, column, self.applied())


def _rewrite(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("__new"))
    cols = [F.coalesce(F.col("__new"), F.col(column)).alias(column) if c == column else F.col(c) for c in df.columns]
    return df.join(m, column, "left").select(*cols)


def update_plan(
    model: Model,
    tables: dict[str, DataFrame],
    table: str,
    key_map: DataFrame,
    key: str,
    taken_blocker: str | None = None,
) -> UpdatePlan:
    """Plan ``UPDATE table SET key = new WHERE key = old`` for every row of ``key_map(old, new)``.

    A child that restricts updates and names the old key blocks it.  A new key that already
    names a row of the table, or that two old keys share, blocks it too, reported under
    ``taken_blocker`` (the table's name by default).  Children that cascade are rewritten.
    """
    taken_name = taken_blocker or table
    key_map = key_map.select("old", "new").distinct()
    own_keys = tables[table].select(F.col(key).alias("new")).distinct()
    blockers = [
        key_map.join(own_keys, "new", "left_semi").select("old", F.lit(taken_name).alias("blocker")),
        key_map.groupBy("new")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .join(key_map, "new")
        .select("old", F.lit(taken_name).alias("blocker")),
    ]
    cascades: list[tuple[str, str]] = []
    counts: list[tuple[str, DataFrame]] = []
    for ref in model.children(table):
        child = tables[ref.child]
        if ref.on_update == "restrict":
            named = child.select(F.col(ref.column).alias("old")).distinct()
            blockers.append(key_map.join(named, "old", "left_semi").select("old", F.lit(ref.child).alias("blocker")))
        else:
            cascades.append((ref.child, ref.column))
            cnt = (
                child.groupBy(F.col(ref.column).alias("old"))
                .agg(F.count(F.lit(1)).alias(f"rewritten_{ref.child}"))
                .join(key_map.select("old"), "old", "left_semi")
            )
            counts.append((ref.child, cnt))
    blocked = reduce(DataFrame.unionByName, blockers).groupBy("old").agg(_sorted_names("blocker").alias("blocked_by"))
    outcome = key_map.join(blocked, "old", "left").withColumn(
        "blocked_by", F.coalesce("blocked_by", F.array().cast("array<string>"))
    )
    outcome = outcome.withColumn("updated", F.size("blocked_by") == 0)
    for name, cnt in counts:
        col = f"rewritten_{name}"
        outcome = outcome.join(cnt, "old", "left").withColumn(
            col, F.when(F.col("updated"), F.coalesce(F.col(col), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        )
    return UpdatePlan(table, key, outcome, cascades)
