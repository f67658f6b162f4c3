"""Forecast invoiced revenue per billing country and month.

The model is a level per country (its mean month over the last year), the
year's shape and the growth from year to year.  Shape and growth are learned
from all countries together, since single months of a small country are mostly
chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.plans.curation import latest_invoice_versions
from encore.session import settled
from encore.sources.snapshots import write_version

HORIZON = 6
#: Years that shape the seasons, and bounds on the yearly growth carried on.
SEASON_YEARS, LEAST_GROWTH, MOST_GROWTH = 3, 0.5, 2.0


def month_number(date: str | Column) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def _monthly(invoice: DataFrame, before: int) -> DataFrame:
    """Revenue per country and month from invoices dated before a month; each counts at its newest version among them."""
    known = latest_invoice_versions(invoice.where(month_number("invoice_date") < before))
    return (known.groupBy(F.col("billing_country").alias("country"), month_number("invoice_date").alias("number"))
            .agg(F.sum("total").cast("decimal(38,2)").alias("revenue")))


def fit_revenue_model(monthly: DataFrame, start: int) -> DataFrame:
    """Learn from ``monthly`` (``country``, ``number``, ``revenue``) up to the month ``start``, from which forecasts begin.

    Returns one row per country: ``level``, ``growth`` (yearly), ``season`` (a
    factor for each calendar month) and ``start``.
    """
    # One row per month of the shop's history.
    totals = {r.number: float(r.revenue) for r in monthly.groupBy("number").agg(F.sum("revenue").alias("revenue")).collect()}
    months = start - min(totals, default=start)
    years = min(months // 12, SEASON_YEARS)
    recent = [totals.get(m, 0.0) for m in range(start - 12 * years, start)]
    season = [1.0] * 12
    if sum(recent) > 0:
        season = [12 * sum(x for i, x in enumerate(recent, start - 12 * years) if i % 12 == m) / sum(recent) for m in range(12)]
    growth = 1.0
    if years > 1 and sum(recent[-24:-12]) > 0:
        growth = min(max(sum(recent[-12:]) / sum(recent[-24:-12]), LEAST_GROWTH), MOST_GROWTH)
    last_year = F.when(F.col("number") >= start - 12, F.col("revenue").cast("double"))
    return monthly.groupBy("country").agg((F.coalesce(F.sum(last_year), F.lit(0.0)) / max(min(months, 12), 1)).alias("level")).select(
        "country", "level", F.lit(growth).alias("growth"), F.array(*map(F.lit, season)).alias("season"), F.lit(start).alias("start"))


def forecast(model: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``country``, ``number`` and ``forecast`` for the first ``horizon`` months from the model's start."""
    # The level stands for the middle of the year before the start.
    ahead = (F.col("number") - F.col("start") + 6.5) / 12
    value = F.col("level") * F.pow("growth", ahead) * F.get("season", F.col("number") % 12)
    return (model.withColumn("number", F.explode(F.sequence(F.col("start"), F.col("start") + horizon - 1)))
            .select("country", "number", F.greatest(value, F.lit(0.0)).alias("forecast")))


def revenue_forecast(invoice: DataFrame, base: str, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the ``horizon`` months after the last full month, and for those up to it beside what came.

    The month of the newest invoice isn't over, so the one before it is the
    last.  Forecasts of past months come from a model that knows only invoices
    from before them.  A country appears if it has such invoices.  The model of
    the future months is stored below ``base``.
    """
    newest = invoice.agg(F.max(month_number("invoice_date"))).first()[0] or 0
    first_test = newest - horizon
    past = settled(_monthly(invoice, first_test))
    now = settled(_monthly(invoice, newest))
    tested = forecast(fit_revenue_model(past, first_test), horizon)
    came = now.select(F.col("country").alias("c"), F.col("number").alias("n"), "revenue")
    tested = (tested.join(came, F.col("country").eqNullSafe(F.col("c")) & (F.col("number") == F.col("n")), "left")
              .select("country", "number", "forecast", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    known = past.select(F.col("country").alias("c")).distinct()
    model = write_version(fit_revenue_model(now, newest), base)
    future = (forecast(model, horizon).join(known, F.col("country").eqNullSafe(F.col("c")), "left_semi")
              .withColumn("revenue", F.lit(None).cast("decimal(38,2)")))
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), (F.col("number") % 12 + 1).cast("int"), F.lit(1))
    return tested.unionByName(future).select("country", month.alias("month"), "forecast", "revenue")
