"""The shop's standard report run: every core analysis written to its own folder.

Each analysis runs with its default parameters and is written to its own
folder, ``{out_dir}/{name}/v=000001``.  Spark marks a folder complete
(``_SUCCESS``) only when its write job commits, so a restarted run skips
finished analyses and redoes any that were cut off, in a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import affinity, customers, lifecycle, prepare, sales
from encore.sources.snapshots import latest_version, write_version
from encore.sources.store import Store

# The standard analyses, in the order the report runs them.
STANDARD_ANALYSES: dict[str, Callable[[Store], DataFrame]] = {
    "customer_null_fill": lambda s: prepare.fill_customer_nulls(s.shopper),
    "track_composer_fill": lambda s: prepare.fill_track_composer(s.track),
    "root_employees": prepare.root_employees,
    "album_release_year_column": lambda s: prepare.add_release_year(s.album),
    "top_tracks_in_market": sales.top_tracks_in_market,
    "top_artist_in_market": sales.top_artist_in_market,
    "customers_by_country": customers.customers_by_country,
    "revenue_by_country": sales.revenue_by_country,
    "revenue_by_state": sales.revenue_by_state,
    "revenue_by_city": sales.revenue_by_city,
    "top_customers_per_country": customers.top_customers_per_country,
    "top_track_per_customer": customers.top_track_per_customer,
    "purchase_frequency": customers.purchase_frequency,
    "average_order_value": customers.average_order_value,
    "monthly_seasonality": sales.monthly_seasonality,
    "churn_rate": lifecycle.churn_rate,
    "genre_sales_share": sales.genre_sales_share,
    "artist_revenue_in_market": sales.artist_revenue_in_market,
    "multi_genre_customers": customers.multi_genre_customers,
    "genre_rank_in_market": sales.genre_rank_in_market,
    "inactive_customers": lifecycle.inactive_customers,
    "top_album_per_top_genre": sales.top_album_per_top_genre,
    "top_genre_per_foreign_country": sales.top_genre_per_foreign_country,
    "tenure_cohort_comparison": lifecycle.tenure_cohort_comparison,
    "genre_affinity": affinity.genre_affinity,
    "artist_affinity": affinity.artist_affinity,
    "album_affinity": affinity.album_affinity,
    "regional_churn": lifecycle.regional_churn,
    "churn_risk_by_country": lifecycle.churn_risk_by_country,
    "customer_lifetime_value": lifecycle.customer_lifetime_value,
    "country_spend_per_customer": sales.country_spend_per_customer,
}


def run_report(spark: SparkSession, store: Store, out_dir: str,
               analyses: dict[str, Callable[[Store], DataFrame]] | None = None) -> DataFrame:
    """Write each analysis under ``{out_dir}/{name}``; return (analysis_name, rows_written).

    Analyses with a finished folder are kept as they are.
    """
    chosen = analyses or STANDARD_ANALYSES
    counts = []
    for name, analysis in chosen.items():
        base = f"{out_dir}/{name}"
        if latest_version(spark, base) is None:
            write_version(analysis(store), base)
        counts.append(spark.read.parquet(latest_version(spark, base))
                      .agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("analysis_name"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def _report_sql() -> str:
    homes = (prepare, sales, customers, lifecycle, affinity)
    parts = []
    for name in STANDARD_ANALYSES:
        sql = next(getattr(m, f"{name.upper()}_SQL") for m in homes if hasattr(m, f"{name.upper()}_SQL"))
        parts.append(f"SELECT '{name}' AS analysis_name, (SELECT COUNT(*) FROM ({sql})) AS rows_written")
    return "\nUNION ALL\n".join(parts)


ANALYSIS_REPORT_RUN_SQL = _report_sql()
