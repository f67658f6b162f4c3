"""Approximate aggregates: distinct buyers and order-value quantiles.

Sketches merge map-side, so a track or country holding a large share of all
rows costs the same as any other: each task ships one small sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import month_start
from encore.sources.store import Store

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01
# A sketch of buyers has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_buyers_per_track(store: Store) -> DataFrame:
    """Estimated distinct customers who bought each track, exact for tracks with few buyers."""
    lines = store.invoice_line.where(F.col("track_id").isNotNull()).select("invoice_id", "track_id")
    invoices = store.invoice.where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id")
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return (lines.join(invoices, "invoice_id").groupBy("track_id")
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("buyers")))


def approx_monthly_active_buyers(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month (its first day)."""
    return (store.invoice.where(F.col("customer_id").isNotNull())
            .groupBy(month_start("invoice_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers")))


def approx_order_value_quantiles(store: Store, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice total per billing country."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (store.invoice.groupBy(F.col("billing_country").alias("country"))
            .agg(q.alias("q"))
            .select("country", *[F.col("q")[i].cast("decimal(10,2)").alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))]))
