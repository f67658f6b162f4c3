"""Ready-to-run analyses: each takes a session and the folder holding the shop's tables.

These are the entry points a scheduler calls.  Each loads the eight tables
lazily with their declared schemas and returns the analysis with its default
parameters; nothing runs until the caller writes or collects the result.
Jobs that store tables write under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import affinity, approx, current, customers, forecast, graph, lifecycle, marketing, quality, sales
from pyspark.sql import functions as F
from encore.operators import models, prepare
from encore.plans import curation, report, upkeep
from encore.session import shared_dir
from encore.sources.snapshots import input_tag, latest_version, new_version_path, run_folder
from encore.sources.store import TABLES, load_store, read_table, table_path
from encore.streaming import invoices as streams

# sales


def market_track_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.market_track_sales(load_store(spark, root))


def top_tracks_in_market(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_tracks_in_market(load_store(spark, root))


def top_artist_in_market(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_artist_in_market(load_store(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_country(load_store(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_state(load_store(spark, root))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_city(load_store(spark, root))


def billing_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return sales.billing_revenue_rollup(load_store(spark, root))


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_seasonality(load_store(spark, root))


def monthly_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue_by_year(load_store(spark, root))


def cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.cumulative_monthly_revenue(load_store(spark, root))


def yearly_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.yearly_growth_by_country(load_store(spark, root))


def genre_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return sales.genre_sales_share(load_store(spark, root))


def artist_revenue_in_market(spark: SparkSession, root: str) -> DataFrame:
    return sales.artist_revenue_in_market(load_store(spark, root))


def genre_rank_in_market(spark: SparkSession, root: str) -> DataFrame:
    return sales.genre_rank_in_market(load_store(spark, root))


def top_album_per_top_genre(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_album_per_top_genre(load_store(spark, root))


def top_genre_per_foreign_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_genre_per_foreign_country(load_store(spark, root))


def country_spend_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return sales.country_spend_per_customer(load_store(spark, root))


def genre_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.genre_country_revenue(load_store(spark, root))


def top_tracks_per_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_tracks_per_country(load_store(spark, root))


def top_artist_per_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_artist_per_country(load_store(spark, root))


def genre_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales.genre_trend_by_year(load_store(spark, root))


def composer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.composer_revenue(load_store(spark, root))


def unsold_tracks(spark: SparkSession, root: str) -> DataFrame:
    return sales.unsold_tracks(load_store(spark, root))


def price_point_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_point_revenue(load_store(spark, root))


def artist_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.artist_catalog_summary(load_store(spark, root))


def track_length_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.track_length_revenue(load_store(spark, root))

# customers


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_by_country(load_store(spark, root))


def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_per_country(load_store(spark, root))


def top_track_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_track_per_customer(load_store(spark, root))


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_frequency(load_store(spark, root))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.average_order_value(load_store(spark, root))


def multi_genre_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.multi_genre_customers(load_store(spark, root))


def customer_spend_deciles(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_spend_deciles(load_store(spark, root))


def pareto_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return customers.pareto_revenue_share(load_store(spark, root))


def duplicate_customer_candidates(spark: SparkSession, root: str) -> DataFrame:
    return customers.duplicate_customer_candidates(load_store(spark, root))


def inter_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    return customers.inter_purchase_interval(load_store(spark, root))


def repeat_within_90_days(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_within_90_days(load_store(spark, root))


def customer_spend_change(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_spend_change(load_store(spark, root))


def employee_support_load(spark: SparkSession, root: str) -> DataFrame:
    support = spark.read.schema("customer_id BIGINT, support_rep_id BIGINT").parquet(table_path(root, "shopper_support"))
    return customers.employee_support_load(load_store(spark, root), support)


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_buyer_rate(load_store(spark, root))

# lifecycle


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.churn_rate(load_store(spark, root))


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.inactive_customers(load_store(spark, root))


def country_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.country_scorecard(load_store(spark, root))


def regional_churn(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.regional_churn(load_store(spark, root))


def churn_risk_by_country(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.churn_risk_by_country(load_store(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.customer_lifetime_value(load_store(spark, root))


def churned_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.churned_customer_profile(load_store(spark, root))


def tenure_cohort_comparison(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.tenure_cohort_comparison(load_store(spark, root))


def monthly_churn_history(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.monthly_churn_history(load_store(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.cohort_retention(load_store(spark, root))


def new_vs_returning_monthly(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.new_vs_returning_monthly(load_store(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.customer_profile(load_store(spark, root))

# affinity


def genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.genre_affinity(load_store(spark, root))


def artist_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.artist_affinity(load_store(spark, root))


def album_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.album_affinity(load_store(spark, root))


def genre_pairs_within_invoice(spark: SparkSession, root: str) -> DataFrame:
    return affinity.genre_pairs_within_invoice(load_store(spark, root))


def genre_association_rules(spark: SparkSession, root: str) -> DataFrame:
    return affinity.genre_association_rules(load_store(spark, root))


def album_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return affinity.album_recommendations(load_store(spark, root))

# graph


def artist_copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.artist_copurchase_rank(load_store(spark, root))


def album_copurchase_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graph.album_copurchase_clusters(load_store(spark, root))


def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return graph.employee_hierarchy(load_store(spark, root))

# quality


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_value_profile(load_store(spark, root))


def duplicate_row_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_profile(load_store(spark, root))


def reference_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.reference_integrity_report(load_store(spark, root))


def invoice_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_total_reconciliation(load_store(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.basket_size_distribution(load_store(spark, root))

# approx


def approx_buyers_per_track(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_buyers_per_track(load_store(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(load_store(spark, root))


def approx_monthly_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_buyers(load_store(spark, root))



def _out(spark: SparkSession, root: str, what: str) -> str:
    """The stored table's folder, the same in every session."""
    return f"{shared_dir(spark)}/encore/{input_tag(root)}/{what}"


def _run(spark: SparkSession, root: str, what: str, tables: tuple[str, ...] = TABLES, grows: bool = False) -> str:
    """The folder in which a job on these tables goes on after a stop; changed tables start a new one."""
    return run_folder(spark, _out(spark, root, what), [table_path(root, t) for t in tables], grows)


# preparation


def customer_null_fill(spark: SparkSession, root: str) -> DataFrame:
    cleaned = prepare.fill_customer_nulls(read_table(spark, root, "shopper"))
    return curation.store_cleaned(cleaned, _out(spark, root, "customer"))


def track_composer_fill(spark: SparkSession, root: str) -> DataFrame:
    cleaned = prepare.fill_track_composer(read_table(spark, root, "track"))
    return curation.store_cleaned(cleaned, _out(spark, root, "track"))


def root_employees(spark: SparkSession, root: str) -> DataFrame:
    return prepare.root_employees(load_store(spark, root))


def album_release_year_column(spark: SparkSession, root: str) -> DataFrame:
    base = _out(spark, root, "album")
    stored = latest_version(spark, base)
    album = read_table(spark, root, "album")
    if stored:
        years = spark.read.parquet(stored).select("album_id", "ReleaseYear").dropDuplicates(["album_id"])
        album = album.join(years, "album_id", "left")
    return curation.store_cleaned(prepare.add_release_year(album), base)


# curated loads


def invoice_version_merge(spark: SparkSession, root: str) -> DataFrame:
    return curation.merge_invoice_versions(read_table(spark, root, "invoice"), _out(spark, root, "invoice"))


def invoice_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    return curation.load_invoice_lines(read_table(spark, root, "invoice_line"), _out(spark, root, "invoice_line"))


def raw_store_load(spark: SparkSession, root: str) -> DataFrame:
    return curation.load_raw_store(spark, root, _run(spark, root, "curated"))


def analysis_report_run(spark: SparkSession, root: str) -> DataFrame:
    return report.run_report(spark, load_store(spark, root), _run(spark, root, "report"))


# streams


def invoice_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "stream-invoice", ("invoice",), grows=True)
    return streams.stream_invoice_upsert(streams.read_feed(spark, root, "invoice"), f"{out}/table", f"{out}/checkpoint")


def invoice_line_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "stream-lines", ("invoice_line",), grows=True)
    return streams.stream_line_dedup(streams.read_feed(spark, root, "invoice_line"), f"{out}/table",
                                     f"{out}/checkpoint")


def stream_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "stream-country-revenue", ("invoice",), grows=True)
    totals = streams.stream_latest_version_totals(streams.read_feed(spark, root, "invoice"), F.col("billing_country"),
                                                  f"{out}/state", f"{out}/checkpoint")
    return totals.select(F.col("key").alias("country"), "num_invoices", "total_revenue")


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "stream-daily-revenue", ("invoice",), grows=True)
    totals = streams.stream_latest_version_totals(streams.read_feed(spark, root, "invoice"),
                                                  F.to_date("invoice_date"), f"{out}/state", f"{out}/checkpoint")
    return totals.select(F.to_date("key").alias("day"), F.col("num_invoices").alias("invoices"),
                         F.col("total_revenue").alias("revenue"))


def stream_monthly_revenue_watermarked(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "stream-monthly-revenue", ("invoice",), grows=True)
    return streams.stream_monthly_revenue(streams.read_feed(spark, root, "invoice"), 45, f"{out}/table",
                                          f"{out}/checkpoint")


def stream_market_track_sales(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "stream-market-sales", ("invoice_line",), grows=True)
    return streams.stream_market_track_sales(streams.read_feed(spark, root, "invoice_line"), load_store(spark, root),
                                             f"{out}/table", f"{out}/checkpoint")


# models


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    model_path = new_version_path(spark, _out(spark, root, "churn-model"))
    return models.churn_propensity(load_store(spark, root), model_path=model_path)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(load_store(spark, root))


def lifetime_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.lifetime_value_forecast(load_store(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return models.track_recommendations(load_store(spark, root))


# current sales


def sales_dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    return curation.store_cleaned(current.sales_dashboard_cube(load_store(spark, root)), _out(spark, root, "dashboard-cube"))


def weekly_track_chart(spark: SparkSession, root: str) -> DataFrame:
    return current.weekly_track_chart(load_store(spark, root))


def revenue_restatement_history(spark: SparkSession, root: str) -> DataFrame:
    return current.revenue_restatement_history(read_table(spark, root, "invoice"))


# marketing


def promotion_audience(spark: SparkSession, root: str) -> DataFrame:
    return marketing.promotion_audience(load_store(spark, root))


def foreign_genre_preference(spark: SparkSession, root: str) -> DataFrame:
    return marketing.foreign_genre_preference(load_store(spark, root))


def churn_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.churn_risk_factors(load_store(spark, root))


# upkeep


def customer_account_merge(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.merge_accounts(read_table(spark, root, "shopper"), read_table(spark, root, "invoice"), _out(spark, root, "merged-accounts"))


def lapsed_customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.erase_lapsed(read_table(spark, root, "shopper"), read_table(spark, root, "invoice"), _out(spark, root, "erased"))


def country_name_repair(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.repair_country_names(read_table(spark, root, "shopper"), read_table(spark, root, "invoice"), _out(spark, root, "country-names"))


def album_release_year_fill(spark: SparkSession, root: str) -> DataFrame:
    feed = spark.read.schema("release_id BIGINT, album_id BIGINT, release_date STRING").parquet(table_path(root, "album_release"))
    return upkeep.fill_release_years(read_table(spark, root, "album"), feed, _out(spark, root, "release-years"))


def support_reassignment(spark: SparkSession, root: str) -> DataFrame:
    support = spark.read.schema("customer_id BIGINT, support_rep_id BIGINT").parquet(table_path(root, "shopper_support"))
    return upkeep.reassign_support(read_table(spark, root, "shopper"), support, read_table(spark, root, "employee"), _out(spark, root, "support"))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.revenue_forecast(read_table(spark, root, "invoice"), _out(spark, root, "revenue-model"))
