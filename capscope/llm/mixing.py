"""Mix a corpus to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  The cells' token weights are raked
until each marginal meets its targets, no cell giving more than it has.  A document is then
kept with its cell's calibrated probability.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.llm.common import store

DIMENSIONS = ("source", "lang", "topic")
#: Values that a warning names.
NAMED = 20
#: A text's topic is the first whose marks it contains, else "general".
TOPIC_MARKS = {"licensing": ("icense", "opyright"), "contact": ("@", "http")}
BYTES_PER_TOKEN = 4


def topic_of(text: Column) -> Column:
    """Topic by plain marks in the text."""
    topic = F.lit("general")
    for name, marks in reversed(TOPIC_MARKS.items()):
        topic = F.when(reduce(lambda a, b: a | b, (text.contains(m) for m in marks)), name).otherwise(topic)
    return topic


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target share of each value of a dimension: its token share to a power, scaled to sum to one."""
    marginal = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("mass"))
    total = marginal.agg(F.sum("mass")).first()[0]
    return marginal.select(dimension, (F.col("mass") / F.lit(total)).alias("share"))


class UnmetTargetWarning(UserWarning):
    """The mix has less of some values than their targets ask for."""


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, sweeps: int = 100,
         tolerance: float = 0.01) -> DataFrame:
    """``cells`` with the share of its tokens that each one gives, as ``probability``.

    ``targets`` maps a dimension to a table of its values and their ``share`` of the mix, which
    has ``keep`` of all tokens at most.  A value without a target gives nothing.  Where a target
    exceeds what there is, all of that is taken and the mix falls short by the rest.  Sweeps end
    when no cell changes by more than ``tolerance``, or after ``sweeps``.  Values that then miss
    their target by more than that share are named in an ``UnmetTargetWarning``.
    """
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {d: store(t.select(d, (F.col("share") * budget).alias("wanted")), "targets") for d, t in targets.items()}
    state = cells.withColumn("weight", F.col("tokens").cast("double")).withColumn("was", F.lit(0.0))
    for _ in range(sweeps):
        state = state.withColumn("was", F.col("weight"))
        for dimension, target in wanted.items():
            factor = (state.groupBy(dimension).agg(F.sum("weight").alias("given")).join(target, dimension, "left")
                      .select(dimension, F.when(F.col("given") > 0, F.coalesce("wanted", F.lit(0.0)) / F.col("given"))
                              .otherwise(0.0).alias("factor")))
            state = (state.join(factor, dimension)
                     .withColumn("weight", F.least(F.col("weight") * F.col("factor"), F.col("tokens").cast("double")))
                     .drop("factor"))
        state = store(state, "raking")
        moved = state.agg(F.max(F.abs(F.col("weight") - F.col("was")) / F.col("tokens"))).first()[0]
        if moved is None or moved <= tolerance:
            break
    missed = reduce(DataFrame.unionByName, (_missed(state, d, t, tolerance) for d, t in wanted.items()))
    named = [f"{r.dimension} {r.value!r} has {r.share:.0%}" for r in missed.orderBy("share", "dimension", "value").limit(NAMED + 1).collect()]
    if named:
        warnings.warn(f"below target: {', '.join(named[:NAMED])}{' and more' * (len(named) > NAMED)}", UnmetTargetWarning, stacklevel=2)
    return state.select(*targets, (F.col("weight") / F.col("tokens")).alias("probability"))


def _missed(state: DataFrame, dimension: str, target: DataFrame, tolerance: float) -> DataFrame:
    """Values of a dimension that are given less than they should, with the share that they have of it."""
    given = state.groupBy(dimension).agg(F.sum("weight").alias("given"))
    share = F.coalesce("given", F.lit(0.0)) / F.col("wanted")
    return (target.where("wanted > 0").join(given, dimension, "left").where(share < 1 - tolerance)
            .select(F.lit(dimension).alias("dimension"), F.col(dimension).alias("value"), share.alias("share")))


def cell_of(source: Column, lang: Column, text: Column, topic: Column | None = None) -> list[Column]:
    """A document's cell; NULL and empty values of a dimension are one value, ``''``."""
    values = (source.cast("string"), lang.cast("string"), topic_of(text) if topic is None else topic)
    return [F.coalesce(v, F.lit("")).alias(d) for v, d in zip(values, DIMENSIONS, strict=True)]


def tokens_of(text: Column) -> Column:
    """Estimated tokens: a quarter of the bytes, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)).cast("long")


def draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by a document's id and text, so equal rows share it and reruns repeat it."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 52)) / F.lit(float(1 << 52))


def probabilities(rows: DataFrame, power: float = 0.7, keep: float = 0.6,
                  targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sampling probability of each cell, from rows of cells and ``tokens``.

    Dimensions without ``targets`` get tempered shares (see ``tempered_targets``).
    """
    cells = store(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    given = targets or {}
    return rake(cells, {d: given[d] if d in given else tempered_targets(cells, d, power) for d in DIMENSIONS}, keep)


def sampling_plan(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """Cell, tokens, probability and decision for every row of ``docs``.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``; ``options`` go to ``probabilities``.
    """
    text = F.col("text")
    rows = store(docs.select("doc_id", *cell_of(F.col("source"), F.col("lang"), text), tokens_of(text).alias("tokens"),
                             draw(F.col("doc_id"), text, seed).alias("draw")), "mixing")
    return (rows.join(probabilities(rows, **options), list(DIMENSIONS))
            .select("doc_id", *DIMENSIONS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled")))


def sample(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The rows of ``docs`` that ``sampling_plan`` samples, unchanged."""
    own = {c: docs[c] for c in ("doc_id", "source", "lang", "text")}
    cell = cell_of(own["source"], own["lang"], own["text"])
    cells = probabilities(docs.select(*cell, tokens_of(own["text"]).alias("tokens")), **options)
    same = reduce(lambda a, b: a & b, (c == cells[d] for c, d in zip(cell, DIMENSIONS, strict=True)))
    return (docs.join(cells, same).where(draw(own["doc_id"], own["text"], seed) < cells["probability"])
            .select(*(docs[c] for c in docs.columns)))
