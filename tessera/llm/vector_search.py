"""Exact top-k search by inner product with MaxScore pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
SEED_TERMS = 8


def max_score(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best columns of ``postings`` (term by item) for ``query``, ties to smaller ids.

    A term's bound is the most it can add to any score.  The terms whose bounds together stay
    below the k-th best score known so far are non-essential: all postings of the others are added
    up first, then the non-essential terms are probed, widest bound first, for the items that can
    still reach that score.
    """
    if len(ids) <= k:
        return np.lexsort((ids, -(query @ postings)))
    bounds = np.maximum(query * postings.min(1), query * postings.max(1))
    order = np.argsort(-np.abs(bounds))
    first = query[order[:SEED_TERMS]] @ postings[order[:SEED_TERMS]]
    seeds = np.argpartition(-first, k)[: k + 1]
    known = np.sort(query @ postings[:, seeds])[-k]
    rest = np.cumsum(bounds[order][::-1])[::-1]
    cut = int(np.argmax(np.append(rest < known, True)))
    scores, alive = query[order[:cut]] @ postings[order[:cut]], np.arange(len(ids))
    while cut < len(order):
        keep = scores + rest[cut] >= known
        scores, alive = scores[keep], alive[keep]
        terms = order[cut : cut + SEED_TERMS]
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
        cut += SEED_TERMS
    return alive[np.lexsort((ids[alive], -scores))[:k]]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def search(vectors: DataFrame, queries: str, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row that meets ``queries``.

    ``vectors`` has vec_id and embedding; ``queries`` is an SQL condition on vec_id.  Components
    are taken as floor(``scale`` * x), and the score is the inner product of these integers, exact
    up to 2**53.  Ties go to the smaller vec_id.  Rows without vec_id, and vectors that are NULL or
    hold a NULL or non-finite component, take no part; a shorter vector counts as padded by zeros.
    A repeated vec_id is a row of its own, as query and as candidate.

    Every block of queries meets every shard of candidates in one task; the shards' results are
    merged by score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite)
    rows = stored(rows.select("vec_id", whole.alias("terms"), F.monotonically_increasing_id().alias("row")), "vectors")
    asked = rows.where(queries)
    shards, blocks = (max(1, -(-frame.count() // size)) for frame, size in ((rows, SHARD_ROWS), (asked, BLOCK_ROWS)))
    kept = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    kept = kept.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def best(items: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *items["terms"].map(len), *wanted["terms"].map(len)])
        postings = np.ascontiguousarray(_matrix(items["terms"], width).T)
        ids, places = items["vec_id"].to_numpy(), items["row"].to_numpy()
        found = []
        if len(items):
            for row, query_id, query in zip(wanted["row"], wanted["vec_id"], _matrix(wanted["terms"], width)):
                top = max_score(postings, ids, query, k + 1)
                top = top[places[top] != row][:k]
                found.append(pd.DataFrame({"row": row, "query_id": query_id, "vec_id": ids[top], "score": (query @ postings[:, top]).astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    # Columns of their own: Spark prunes those of the right side by the left one's when both are the same.
    kept = kept.select(*[F.col(name).alias(name) for name in kept.columns])
    parts = asked.groupBy("block", "shard").cogroup(kept.groupBy("block", "shard")).applyInPandas(
        lambda wanted, items: best(items, wanted), "row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
