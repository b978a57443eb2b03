"""Sampling documents so that their tokens match target shares of sources, languages and topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

NONE = "(none)"
# Topics by what the text holds, first match first.
TOPICS = {
    "licensing": r"(?i)\blicen[cs]e",
    "contacts": r"[^\s@]+@[^\s@]+\.[a-z]",
    "tables": r" \| ",
    "numbers": r"\d{3}",
}

SMOOTHED = {"source": 0.7, "lang": 0.7, "topic": 1.0}


def topic_of(text: str) -> Column:
    """A coarse topic from the patterns in TOPICS, else ``prose``."""
    out = F.lit("prose")
    for topic, pattern in reversed(TOPICS.items()):
        out = F.when(F.col(text).rlike(pattern), topic).otherwise(out)
    return out


def _targets(cells: DataFrame, column: str, targets: Mapping[str, float] | float) -> DataFrame:
    """(value, target): the wanted share of each value that has tokens; shares add up to one."""
    shares = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("tokens"))
    if not isinstance(targets, Mapping):
        wanted = F.pow("tokens", F.lit(float(targets)))
    else:
        wanted = F.lit(0.0)
        for value, share in targets.items():
            wanted = F.when(F.col("value") == value, float(share)).otherwise(wanted)
    shares = shares.withColumn("wanted", wanted)
    return shares.select("value", (F.col("wanted") / F.sum("wanted").over(Window.partitionBy(F.lit(0)))).alias("target"))


def _fit(cells: DataFrame, columns: list[str], tolerance: float, sweeps: int, rounds: int) -> DataFrame:
    """Scale ``weight`` to the shares in ``target_<column>`` of each column in turn; see ``rake``."""
    cells = stored(cells, "cells")
    for _ in range(rounds):
        for column in columns * sweeps:
            total = F.sum("weight").over(Window.partitionBy(column))
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"target_{column}") / total).otherwise(0.0))
        cells = stored(cells, "cells")
        off = [
            cells.groupBy(column).agg(F.abs(F.sum("weight") - F.first(f"target_{column}")).alias("off")).agg(F.max("off")).first()[0]
            for column in columns
        ]
        if max(x or 0.0 for x in off) < tolerance:
            break
    return cells


def _aimed(cells: DataFrame, margins: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """Add the present ``weight`` of each cell and the target shares of its values."""
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, targets in margins.items():
        target = _targets(cells, column, targets).select(F.col("value").alias(column), F.col("target").alias(f"target_{column}"))
        cells = cells.join(target, column)
    return cells


def rake(
    cells: DataFrame, margins: Mapping[str, Mapping[str, float] | float], tolerance: float = 1e-3, sweeps: int = 4, rounds: int = 10
) -> DataFrame:
    """Iterative proportional fitting: add ``weight``, the share of tokens that each cell shall have.

    ``cells`` has one row per combination of the columns named in ``margins``, with its ``tokens``.
    A margin is a mapping from values to shares, or the power to which the present shares are
    raised.  Weights are scaled to each margin in turn, ``sweeps`` times a round, until the
    margins deviate by less than ``tolerance`` or ``rounds`` have passed: targets that contradict
    each other are met as far as the last sweep goes.
    """
    return _fit(_aimed(cells, margins), [*margins], tolerance, sweeps, rounds).drop(*[f"target_{column}" for column in margins])


def _sample_size(cells: DataFrame, margins: Mapping[str, Mapping[str, float] | float], keep: float) -> float:
    """The tokens to sample from raked cells; see ``mix_sources``."""
    tokens, ratio = cells.agg(F.sum("tokens"), F.max(F.col("weight") / F.col("tokens"))).first()
    wanted = keep * (tokens or 0)
    for column in [column for column, targets in margins.items() if isinstance(targets, Mapping)]:
        values = cells.groupBy(column).agg(F.sum("tokens").alias("tokens"), F.first(f"target_{column}").alias("target"))
        reached = values.where("target > 0").agg(F.min(F.col("tokens") / F.col("target"))).first()[0]
        wanted = min(wanted, reached or 0.0)
    return max(wanted, 1 / ratio if ratio else 0.0)


def allot(
    cells: DataFrame, margins: Mapping[str, Mapping[str, float] | float], keep: float, tolerance: float = 1e-3, sweeps: int = 4, rounds: int = 10
) -> DataFrame:
    """Add ``cell_share``, the part of each cell's tokens to sample; see ``rake`` and ``mix_sources``.

    Cells with fewer tokens than they shall have are taken whole, and the others are raked again
    to what is left of the targets, until the cells left have enough.
    """
    columns = [*margins]
    rest = _fit(_aimed(cells, margins), columns, tolerance, sweeps, rounds)
    size, left, whole = _sample_size(rest, margins, keep), 1.0, []
    wanted = F.col("weight") * size
    while (rest.agg(F.sum(F.greatest(wanted - F.col("tokens"), F.lit(0.0)))).first()[0] or 0.0) > tolerance * size:
        full = wanted >= F.col("tokens")
        whole.append(rest.where(full).withColumn("cell_share", F.lit(1.0)))
        left -= whole[-1].agg(F.sum("tokens")).first()[0] / size
        others = rest.where(~full)
        for column in columns:
            taken = F.sum(F.when(full, F.col("tokens") / size).otherwise(0.0))
            values = rest.groupBy(column).agg(F.greatest(F.first(f"target_{column}") - taken, F.lit(0.0)).alias("target"), F.min(full).alias("gone"))
            values = values.where("not gone").drop("gone")
            total = values.agg(F.sum("target")).first()[0]
            target = F.col("target") * (left / total if total else 0.0)
            others = others.drop(f"target_{column}").join(values.select(column, target.alias(f"target_{column}")), column)
        rest = _fit(others, columns, tolerance, sweeps, rounds)
    out = rest.withColumn("cell_share", F.least(wanted / F.col("tokens"), F.lit(1.0)))
    for cells_taken in whole:
        out = out.unionByName(cells_taken)
    return out.select(*columns, "cell_share")


def mix_sources(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float] = SMOOTHED, seed: int = 0, keep: float = 0.7) -> DataFrame:
    """Sample ``docs`` (doc_id, text, source, lang) to target shares of sources, languages and topics.

    Returns the sampled rows with all their columns.  Tokens are estimated as a quarter of the
    bytes.  ``targets`` gives ``source``, ``lang`` and ``topic`` a mapping from values to shares, or
    the power to which the present shares are raised: below 1 it lifts small groups.  Each document is
    kept with a probability in proportion to its cell's raked weight over its tokens.

    The sample is the largest that meets all targets, but not less than ``keep`` of all tokens, as
    far as values with a share of their own in ``targets`` have enough.  Cells too small for their
    part of it are kept whole and the others make up for them, so that a rare value does not shrink
    the sample.  The choice depends on
    doc_id, text and ``seed`` only: equal rows are kept or dropped together.  NULL sources and
    languages are values of their own, named ``(none)``; NULL or empty texts carry no tokens and
    stay.  Topics are those of the column ``topic``, or read from patterns in the text without one.
    """
    names = ["source", "lang", "topic"]
    tokens = F.ceil(F.octet_length("text") / 4)
    topic = F.coalesce("topic", F.lit(NONE)) if "topic" in docs.columns else F.coalesce(topic_of("text"), F.lit("prose"))
    cell = [F.coalesce(F.col(c), F.lit(NONE)).alias(f"cell_{c}") for c in names[:2]] + [topic.alias("cell_topic")]
    sized = docs.select(*cell, tokens.alias("tokens")).where("tokens > 0")
    cells = stored(sized.groupBy("cell_source", "cell_lang", "cell_topic").agg(F.sum("tokens").alias("tokens")), "cells")
    shares = stored(allot(cells, {f"cell_{name}": targets[name] for name in names}, keep), "shares")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    empty = F.coalesce(F.col("text") == "", F.lit(True))
    keyed = docs.select(F.struct("*").alias("doc"), *cell, chance.alias("chance"), empty.alias("empty"))
    joined = keyed.join(shares, ["cell_source", "cell_lang", "cell_topic"], "left")
    return joined.where(F.col("empty") | F.coalesce(F.col("chance") < F.col("cell_share"), F.lit(True))).select("doc.*")
