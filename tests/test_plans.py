"""Plan shape: filters reach the scan, per-group top-k is limited early, no Python in the plan."""

import re

import pytest
from pyspark.sql import functions as F

from encore import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [n for n in ("top_tracks_in_market", "top_artist_in_market", "revenue_by_city", "genre_sales_share",
                    "top_album_per_top_genre", "top_genre_per_foreign_country", "country_spend_per_customer",
                    "top_customers_per_country", "top_track_per_customer", "churn_rate", "regional_churn",
                    "churn_risk_by_country", "customer_lifetime_value", "tenure_cohort_comparison",
                    "genre_affinity", "album_affinity", "customer_spend_deciles", "monthly_churn_history",
                    "billing_revenue_rollup", "reference_integrity_report", "missing_value_profile")]


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in text


def test_market_filter_reaches_the_scan(spark, data_dir):
    text = plan(jobs.top_tracks_in_market(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(country,USA)" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(jobs.revenue_by_country(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<billing_country:string,total:decimal(10,2)>" in text


@pytest.mark.parametrize("name", ["top_customers_per_country", "top_track_per_customer", "top_album_per_top_genre",
                                  "top_genre_per_foreign_country", "top_tracks_per_country"])
def test_per_group_top_k_uses_window_group_limit(spark, data_dir, name):
    assert "WindowGroupLimit" in plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
