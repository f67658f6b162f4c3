"""Revenue forecasts against repeating last year, and their independence of the months they are tested on."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from encore.operators.forecast import month_number, revenue_forecast
from encore.plans.curation import latest_invoice_versions
from encore.sources.store import SCHEMAS, read_table


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecasts_beat_repeating_last_year(spark, data_dir, scratch, size):
    invoice = read_table(spark, f"{data_dir}/{size}", "invoice")
    monthly = latest_invoice_versions(invoice).groupBy("billing_country", month_number("invoice_date").alias("n")).agg(F.sum("total").alias("r"))
    came = {(r.billing_country, r.n): r.r for r in monthly.collect()}
    found = revenue_forecast(invoice, scratch).collect()
    tested = [(r.country, r.month.year * 12 + r.month.month - 1, r.forecast, r.revenue) for r in found if r.revenue is not None]
    last = max(n for _, n in came) - 1
    assert {n for _, n, _, _ in tested} == set(range(last - 5, last + 1))
    assert {r.month.year * 12 + r.month.month - 1 for r in found if r.revenue is None} == set(range(last + 1, last + 7))
    assert len(found) == 12 * len({c for c, n in came if n < last - 5}) and all(r.forecast >= 0 for r in found)
    assert all(revenue == came.get((c, n), 0) for c, n, _, revenue in tested)
    ours = sum(abs(forecast - float(revenue)) for _, _, forecast, revenue in tested)
    assert ours <= sum(abs(float(came.get((c, n - 12), 0)) - float(revenue)) for c, n, _, revenue in tested)

    first_test = min(r.month for r in found)
    newest = invoice.select(F.max("invoice_date")).scalar()
    blind = revenue_forecast(invoice.where((F.col("invoice_date") < F.lit(first_test)) | (F.col("invoice_date") == newest)), scratch)
    past = {(r.country, r.month): r.forecast for r in found if r.revenue is not None}
    assert {(r.country, r.month): r.forecast for r in blind.collect() if r.revenue is not None} == pytest.approx(past)


def test_short_and_empty_histories(spark, scratch):
    assert revenue_forecast(spark.createDataFrame([], SCHEMAS["invoice"]), scratch).count() == 0
    rows = [(i, 1, d, "a", "b", None, None, None, 10 * i, d) for i, d in enumerate(map(date.fromisoformat, ["2024-01-05", "2024-02-05", "2024-10-05"]), 1)]
    kinds = [f.dataType.simpleString() for f in SCHEMAS["invoice"]]
    invoice = spark.createDataFrame(rows, "a int, b int, c date, d string, e string, f string, g string, h string, i int, j date").toDF(*SCHEMAS["invoice"].fieldNames())
    invoice = invoice.select(*(F.col(n).cast(k).alias(n) for n, k in zip(invoice.columns, kinds)))
    found = revenue_forecast(invoice, scratch).where("revenue is not null").collect()
    assert len(found) == 6 and all(r.country is None and r.forecast == pytest.approx(10.0) for r in found if r.month < date(2024, 5, 1)) and found[0].revenue is not None
