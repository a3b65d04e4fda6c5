"""Exact quantiles per group without gathering a group on one task.

Values are first reduced to (group, value, weight) rows, so a hot group is
spread by value from the first shuffle on.  Each value then falls into a
monotone value bucket (64 per doubling of the magnitude), which bounds the
number of buckets per group by a constant and the values per bucket by
the value resolution, not by the row count.  Running weights inside each
(group, bucket) plus the weight of all lower buckets of the group give
each value its rank range; the values at the two ranks around each
requested position are picked with a grouped aggregate and interpolated
linearly, as in ``percentile``.  Every step is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 64


def value_bucket(v: Column) -> Column:
    """A bucket number that never decreases as the value increases."""
    octave = F.least(F.log2(F.abs(v)), F.lit(1025.0))  # infinity lies above all other values
    a = F.floor((octave + F.lit(1100.0)) * F.lit(float(BUCKETS_PER_OCTAVE))) + 1
    return F.when(v > 0, a).when(v < 0, -a).otherwise(F.lit(0)).cast("long")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    count_col: str = "n",
    total_col: str | None = None,
) -> DataFrame:
    """Interpolated percentiles of ``value`` for each group of ``keys``.

    The percentile at p sits at zero-based position p * (n - 1) of the
    sorted non-null values, interpolating between its neighbours.  Rows
    with a null key or a null or NaN value are left out.  Returns the keys,
    ``count_col`` (values counted) and one column per probability;
    ``total_col`` adds the sum of the values.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"p{round(p * 100)}" for p in probs]
    v = F.col(value).cast("double")
    base = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    weights = (
        base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w")).withColumn("_b", value_bucket(F.col("_v")))
    )
    # Never null, but the join below would ask for it in one branch only and so scan the data twice.
    weights = weights.where(F.col("_b").isNotNull())
    upto = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = weights.withColumn("_lcum", F.sum("_w").over(upto))
    buckets = weights.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bw"))
    lower = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        *keys, "_b",
        F.coalesce(F.sum("_bw").over(lower), F.lit(0)).alias("_off"),
        F.sum("_bw").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ranked = local.join(offsets, [*keys, "_b"])
    first = F.col("_off") + F.col("_lcum") - F.col("_w")
    last = F.col("_off") + F.col("_lcum") - 1
    aggs = [F.first("_n").alias("_n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((first <= r) & (r <= last), F.col("_v"))).alias(f"_{side}{i}"))
    if total_col:
        aggs.append(F.sum(F.col("_v") * F.col("_w")).alias(total_col))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out_cols = [F.col(k) for k in keys] + [F.col("_n").cast("long").alias(count_col)]
    out_cols += [F.col(total_col)] if total_col else []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out_cols.append(
            F.when(hi == lo, lo_v).otherwise((hi - pos) * lo_v + (pos - lo) * hi_v).alias(name)
        )
    return picked.select(*out_cols)
