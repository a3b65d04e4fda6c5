"""Global orderings that stay distributed.

A running total over a whole table written as an unpartitioned window puts
every row on one task.  ``ordered_running_sum`` instead range-partitions the
rows on the sort key, takes the running total inside each range, and adds
the totals of all earlier ranges, which form a table with one row per range
and so are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyline.sources.workspace import checkpoint_root

_PART = "_range_part"


def ordered_running_sum(
    df: DataFrame,
    order_by: Sequence[Column],
    value: str | None = None,
    row_col: str = "_row",
    cum_col: str = "_cum",
    total_col: str | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Add the 1-based position of each row in a total order and, when
    ``value`` is given, the inclusive running sum of that column (and,
    with ``total_col``, its sum over all rows).

    ``order_by`` must define a total order (finish it with a unique key),
    otherwise positions among equal rows are arbitrary.

    The ranged rows are read twice.  They are written to a checkpoint
    between, as Spark would otherwise drop unneeded columns from one read
    alone and sample other ranges for it.  ``narrow`` says that every
    column of ``df`` is sorted by or summed, so that both reads need the
    same ones and can share one exchange instead.
    """
    ranged = df.repartitionByRange(*order_by).withColumn(_PART, F.spark_partition_id())
    if not narrow or df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        checkpoint_root(df.sparkSession)
        ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy(_PART).orderBy(*order_by)
    local_cols = [F.row_number().over(within).alias("_lrow")]
    size_cols = [F.count(F.lit(1)).alias("_pn")]
    if value is not None:
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local_cols.append(F.sum(value).over(upto).alias("_lcum"))
        size_cols.append(F.coalesce(F.sum(value), F.lit(0)).alias("_ps"))
    local = ranged.select("*", *local_cols)

    # One row per range partition: bounded by the partition count.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_roff")]
    if value is not None:
        offset_cols.append(F.coalesce(F.sum("_ps").over(earlier), F.lit(0)).alias("_coff"))
        if total_col is not None:
            offset_cols.append(F.sum("_ps").over(Window.partitionBy()).alias(total_col))
    offsets = ranged.groupBy(_PART).agg(*size_cols).select(_PART, *offset_cols)

    out = local.join(F.broadcast(offsets), _PART).withColumn(
        row_col, (F.col("_lrow") + F.col("_roff")).cast("long")
    )
    drop = [_PART, "_lrow", "_roff"]
    if value is not None:
        out = out.withColumn(cum_col, F.col("_lcum") + F.col("_coff"))
        drop += ["_lcum", "_coff"]
    return out.drop(*drop)


def top_keys(df: DataFrame, key: str, metric: str, n: int) -> DataFrame:
    """The ``n`` keys with the largest ``metric``, ties broken by key ascending.

    Spark plans this as a take-ordered top-k, so only ``n`` rows per task
    travel to the final merge.
    """
    return df.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(n).select(key)
