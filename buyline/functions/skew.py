"""Joins in which a few keys hold much of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy above one part in so many of all rows, so there are fewer heavy keys than that.
PARTS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Does Spark's own estimate let it send ``df`` to every task?"""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return 0 <= int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str, how: str = "left") -> DataFrame:
    """``rows`` joined to a ``lookup`` of few rows per key, without a task for each heavy key.

    A lookup small enough to be broadcast is joined as it is.  Beyond that size the keys of
    ``rows`` are counted first.  The rows of each heavy one are dealt over several tasks by
    the hash of ``spread_by``, its lookup rows copied to each; all other keys stay as they are.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    total = rows.select(F.count(F.lit(1))).scalar()
    heavy = (
        rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") * PARTS > total)
        .select(*on, F.ceil(F.col("_n") * PARTS / total).alias("_pieces"))
    )
    no_key = F.greatest(*(F.col(k).isNull() for k in on), F.lit(False))  # such rows meet nothing, wherever they go
    pieces = F.coalesce("_pieces", F.when(no_key, PARTS), F.lit(1))
    dealt = rows.join(F.broadcast(heavy), list(on), "left").withColumn("_piece", F.pmod(F.xxhash64(spread_by), pieces))
    copies = lookup.join(F.broadcast(heavy), list(on), "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_pieces", F.lit(1)) - 1))
    )
    return dealt.drop("_pieces").join(copies.drop("_pieces"), [*on, "_piece"], how).drop("_piece")
