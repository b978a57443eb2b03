"""A Merkle tree over the rows of a table: one root vouches for all rows, and a short proof for each.

Rows are hashed into leaves.  The leaves of each group form a tree whose nodes hash up to
``FANOUT`` consecutive nodes below them, and the groups' roots form one more tree.  A row's proof
lists its siblings on every level up to the common root, so that a single row can be checked
without any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.operators.prefix import prefix_by_key

FANOUT = 16
BLOCK = FANOUT**2


def row_hash(*values: str | Column) -> Column:
    """SHA-256 over the values, each written as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def siblings(proof: str | Column) -> Column:
    """The siblings of a proof from the lowest level to the highest, as one text."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), "")


def _run(nodes: Column, at: Column) -> Column:
    """The siblings of the node at place ``at``, counted from 0, on either side of it."""
    inside = (at % FANOUT).cast("int")
    left = F.slice(nodes, (at - inside + 1).cast("int"), inside)
    right = F.slice(nodes, (at + 2).cast("int"), FANOUT - 1 - inside)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _parents(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(nodes, start, FANOUT), ""), 256))


def _exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round: blocks learn the siblings of the subtree of ``span`` blocks that each is part of.

    The block at each place of a subtree meets those at the same place of the sibling subtrees, so
    every group holds one block per sibling.  All blocks of a subtree get to know its parent this
    way, and nothing has to be handed down again.  The last subtree of a tree may have fewer
    blocks; they take the missing places in turn.
    """
    place = F.col("block") % span
    present = F.least(F.lit(span), F.col("count") - F.col("block") + place)
    places = F.when(F.col("count") > span, F.sequence(place, F.lit(span - 1).cast("long"), present)).otherwise(F.array(place))
    group = Window.partitionBy("tree", F.floor(F.col("block") / (span * FANOUT)), "place")
    met = F.array_sort(F.collect_list(F.struct("block", "top")).over(group))
    rows = blocks.withColumn("place", F.explode(places)).withColumn("met", met).where(F.col("place") == place)
    nodes, at = F.col("met.top"), F.floor(F.col("block") / span) % FANOUT
    open_tree = F.col("count") > span
    return rows.select(
        "tree", "block", "count",
        F.when(open_tree, F.sha2(F.array_join(nodes, ""), 256)).otherwise(F.col("top")).alias("top"),
        F.when(open_tree, F.concat("path", F.array(_run(nodes, at)))).otherwise(F.col("path")).alias("path"),
    )


def _grow(rows: DataFrame, tree: Column, order: list[str], leaf: str) -> DataFrame:
    """Blocks of ``BLOCK`` consecutive rows of each tree, with the path from the block to the tree's root.

    Rows are numbered by range partitioning, so a tree with most rows spreads over many tasks.
    """
    keys = [F.col(name).alias(f"order{i}") for i, name in enumerate(order)]
    keyed = rows.select(
        F.struct("*").alias("row"), tree.alias("tree"), *keys, F.col(leaf).alias("leaf"),
        F.monotonically_increasing_id().alias("tie"), F.lit(1).cast("long").alias("one"),
    )
    placed = prefix_by_key(keyed, "tree", [*[f"order{i}" for i in range(len(order))], "leaf", "tie"], "one", "sum", "earlier")
    placed = placed.withColumn("at", F.coalesce("earlier", F.lit(0).cast("long")))
    counts = placed.groupBy("tree").agg(F.count("*").alias("leaves"))
    members = F.array_sort(F.collect_list(F.struct("at", "leaf", "row")))
    blocks = placed.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members")).join(counts, "tree")
    blocks = stored(blocks.withColumn("runs", _parents(F.col("members.leaf"))), "manifest-blocks")
    top = F.when(F.col("leaves") == 1, F.col("members")[0]["leaf"]).when(F.col("leaves") <= FANOUT, F.col("runs")[0])
    tops = blocks.select(
        "tree", "block", F.ceil(F.col("leaves") / BLOCK).alias("count"), top.otherwise(_parents(F.col("runs"))[0]).alias("top"),
        F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("path"),
    )
    span, most = 1, tops.agg(F.max("count")).first()[0] or 0
    while span < most:
        tops = _exchange(tops, span)
        span *= FANOUT
    return blocks.join(tops.drop("count"), ["tree", "block"])


def _proofs(blocks: DataFrame) -> DataFrame:
    """(tree, row, path, top) for every row of the blocks."""
    leaves, runs = F.col("members.leaf"), F.col("runs")

    def path(at: Column) -> Column:
        lowest = F.array(_run(leaves, at))
        inner = F.when(F.col("leaves") == 1, F.slice(lowest, 1, 0)).when(F.col("leaves") <= FANOUT, lowest)
        return inner.otherwise(F.concat(lowest, F.array(_run(runs, F.floor(at / FANOUT)))))

    rows = F.transform("members", lambda member, at: F.struct(member["row"].alias("row"), path(at).alias("path")))
    found = blocks.select("tree", "top", "path", F.explode(rows).alias("found"))
    return found.select("tree", "found.row", F.concat("found.path", "path").alias("path"), "top")


def prove(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``, each of which has its hash in ``leaf``.

    The rows of a ``group`` (NULL is a group too) stand in ascending ``order``, NULL first and equal
    ones by hash; the groups in ascending order, NULL first.  While a tree has several nodes, every
    ``FANOUT`` consecutive ones, the last ones even if fewer, are replaced by the hash of their joined
    hexadecimal digests.  ``subroot`` is what remains of a group, ``root`` what remains of the
    subroots.  ``proof`` has one entry per level: the digests to the ``left`` and ``right``.

    Other columns of ``rows`` are kept; they must be comparable, and those three names are replaced.
    No rows give no rows.
    """
    named = rows.drop("subroot", "root", "proof")
    key = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    blocks = stored(_grow(named, key, [order], leaf), "manifest-groups")
    groups = blocks.where("block = 0").select("tree", F.col("members")[0]["row"][group].alias("name"), F.col("top").alias("leaf"))
    above = _proofs(_grow(groups.withColumnRenamed("tree", "member"), F.lit(""), ["name"], "leaf"))
    above = above.select(F.col("row.member").alias("tree"), F.col("path").alias("above"), F.col("top").alias("root"))
    found = _proofs(blocks).join(above, "tree")
    return found.select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("proof"))
