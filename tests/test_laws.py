"""Relations that must hold between reports, on the smallest table set."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore import jobs

from .sqlcheck import multiset


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_invoiced_totals_agree(spark, root):
    total = _sum(spark.read.parquet(f"{root}/invoice.parquet"), "total")
    for name, col in (("revenue_by_country", "total_revenue"), ("revenue_by_state", "total_revenue"),
                      ("revenue_by_city", "total_revenue"), ("monthly_seasonality", "total_revenue"),
                      ("monthly_revenue_by_year", "revenue")):
        assert _sum(getattr(jobs, name)(spark, root), col) == total
    rollup = jobs.billing_revenue_rollup(spark, root)
    for level in ("city", "state", "country", "total"):
        assert _sum(rollup.where(F.col("level") == level), "total_revenue") == total
    cumulative = jobs.cumulative_monthly_revenue(spark, root).orderBy(F.desc("month")).first()
    assert cumulative.cumulative_revenue == total


def test_inactive_customers_are_the_churned_ones(spark, root):
    churned = jobs.churn_rate(spark, root).first().churned_customers
    assert jobs.inactive_customers(spark, root).count() == churned


def test_genre_shares_sum_to_a_hundred(spark, root):
    shares = _sum(jobs.genre_sales_share(spark, root), "genre_percentage")
    assert abs(shares - Decimal("100")) <= Decimal("0.01") * 25


def test_basket_sizes_cover_every_invoice(spark, root):
    invoices = spark.read.parquet(f"{root}/invoice.parquet").select("invoice_id").distinct().count()
    assert _sum(jobs.basket_size_distribution(spark, root), "invoices") == invoices


def test_cohorts_start_at_full_retention(spark, root):
    first = jobs.cohort_retention(spark, root).where("month_offset = 0")
    assert first.where("retention_percent <> 100.00").count() == 0


def test_results_do_not_depend_on_partitioning(spark, root):
    a = multiset(jobs.country_spend_per_customer(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = multiset(jobs.country_spend_per_customer(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
