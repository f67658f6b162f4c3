"""Exact global order statistics without a single-partition window.

A global ``rank()`` over every customer runs in one task.  Here the values are
first reduced to one row per distinct value with its count (a partial
aggregate, so a value shared by a third of all rows costs nothing extra),
then cut into ranges by approximate quantiles.  Each range is ranked on its
own, and the ranges are stitched together with a running sum over a few
hundred range totals.  The result is exact; only the work split uses the
approximation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 256


def greater_counts(df: DataFrame, value: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """One row per distinct non-NULL ``value``: its count ``n`` and ``greater``,
    the number of rows with a strictly greater value.
    """
    levels = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("n")))
    probs = [i / ranges for i in range(1, ranges)]
    # Quantile cut points over the distinct values, computed in one pass.
    cuts = levels.select(F.percentile_approx(F.col(value), probs, 10 * ranges).alias("cuts")).scalar()
    # A value's range is one plus the number of distinct cut points below it.
    below = F.array_position(F.sort_array(F.array_union(cuts, F.array(F.col(value)))), F.col(value))
    ranged = levels.withColumn("range", below.cast("int"))
    totals = ranged.groupBy("range").agg(F.sum("n").alias("range_n"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range", F.coalesce(F.sum("range_n").over(above), F.lit(0)).alias("offset"))
    within = Window.partitionBy("range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    # offsets has one row per range, at most ``ranges`` rows: safe to broadcast.
    return (ranged.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
            .join(F.broadcast(offsets), "range")
            .select(value, "n", (F.col("offset") + F.col("inside")).cast("bigint").alias("greater")))
