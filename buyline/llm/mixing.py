"""Mix sources to target weights by Poisson replication.

A source's target share of the corpus over its present share is the mean number of times
that each of its documents should appear.  Each document draws its own count from the
Poisson distribution of that mean: a hash of the document is the random number, and the
count is where the cumulative distribution passes it.  So no source is gathered anywhere,
and a rerun draws the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.llm.storage import stored

#: A larger mean is drawn as the sum of several draws, since exp(-mean) would vanish.
MEAN_PER_DRAW = 16.0
#: The chance that a draw of mean 16 passes this is below 1e-17.
MOST_PER_DRAW = 80


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7, growth: float = 1.0
) -> DataFrame:
    """(source, rate): how often each document of a source should appear on average.

    ``weights`` gives the target share of each source, in any unit; sources not named get
    none.  Without it, shares are the present ones to the power ``flatten``, which lifts
    small sources.  Shares are shares of characters.  ``growth`` is the size of the mix
    over that of ``docs``.
    """
    size = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    held = docs.groupBy("source").agg(F.sum(size).cast("double").alias("held"))
    if weights is None:
        held = held.withColumn("target", F.pow("held", F.lit(flatten)))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, target double")
        held = held.join(named, "source", "left").fillna(0.0, ["target"])
    # The corpus size in characters per unit of target weight; null if no source has a weight.
    unit = held.agg(F.sum("held") / F.nullif(F.sum("target"), F.lit(0.0))).scalar()
    rate = F.col("target") / F.col("held") * unit * F.lit(float(growth))
    return held.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    flatten: float = 0.7,
    growth: float = 1.0,
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """``docs`` with each document repeated or left out to meet its source's share, in random order.

    Needs doc_id, source and text; all columns come back unchanged.  A null source is a source
    of its own when shares are derived, and has no share when ``weights`` are given.  Rows that
    are equal in doc_id and text draw the same count.  ``copy_column`` adds the copy's number,
    from 1.  An empty table gives an empty one.
    """
    # Written first, so Spark knows how small the table is and need not deal documents out by source.
    rates = stored(repetition_rates(docs, weights, flatten, growth), "rates")
    # The draws of a source share one cumulative distribution, kept as an array beside its rate.
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1)).cast("int")
    steps = F.transform(
        F.sequence(F.lit(0), F.lit(MOST_PER_DRAW)),
        lambda k: F.exp(k * F.log(F.greatest(F.col("mean"), F.lit(1e-300))) - F.col("mean") - F.element_at(F.lit(_LOG_FACTORIALS), k + 1)),
    )
    passed = F.aggregate(
        "chances", F.array().cast("array<double>"), lambda sums, p: F.concat(sums, F.array(p + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0))))
    )
    tables = (
        rates.withColumn("draws", draws)
        .withColumn("mean", F.col("rate") / F.col("draws"))
        .withColumn("chances", steps)
        .select(F.col("source").alias("of_source"), "draws", passed.alias("passed"))
    )
    row = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda total, i: total + F.size(F.filter("passed", lambda p: p <= _uniform(F.xxhash64("mark", i)))),
    )
    copies = (
        row.join(tables, F.col("row.source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", drawn)
        .where("copies > 0")
        .select("row", "mark", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    order = F.xxhash64("mark", "copy")
    out = [F.col("row.*")] + ([F.col("copy").alias(copy_column)] if copy_column else [])
    return copies.orderBy(order).select(*out)


def _uniform(hashed):
    """A 64-bit hash as a number from 0 up to, not including, 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def _log_factorials(n: int) -> list[float]:
    out = [0.0]
    for k in range(1, n + 1):
        out.append(out[-1] + math.log(k))
    return out


_LOG_FACTORIALS = _log_factorials(MOST_PER_DRAW)
