"""Hand-built shop covering NULL references, rank ties, shared titles and exact cut-offs.

All rows are made up for the test.  The newest invoice is 2021-05-31 10:00:00,
so the churn cut-off is 2021-02-28 10:00:00 and the tenure cut-off is
2018-05-31 10:00:00.
"""

from datetime import datetime
from decimal import Decimal as D

import pytest

from encore.operators import  lifecycle, sales
from encore.sources.store import SCHEMAS, store_from_rows


def _rows(table, given, **fixed):
    names = SCHEMAS[table].fieldNames()
    filler = {"string": "x", "bigint": 0, "int": 0, "timestamp_ntz": datetime(2000, 1, 1),
              "timestamp": datetime(2000, 1, 1), "decimal(10,2)": D("0.00")}
    cols = list(given[0]) if given else []
    out = []
    for values in given[1:]:
        row = dict(zip(cols, values))
        out.append(tuple(row.get(n, fixed.get(n, filler[SCHEMAS[table][n].dataType.simpleString()]))
                         for n in names))
    return out


@pytest.fixture(scope="module")
def shop(spark):
    ts = datetime.fromisoformat
    return store_from_rows(spark, {
        "genre": _rows("genre", [("genre_id", "name"), (1, "Rock"), (2, "Metal"), (3, "Jazz"), (4, "Blues")]),
        "artist": _rows("artist", [("artist_id", "name"), (1, "Ash"), (2, "Birch"), (3, "Cedar")]),
        "album": _rows("album", [("album_id", "title", "artist_id"), (1, "Hits", 1), (2, "Hits", 2), (3, "Live", 3)]),
        "employee": _rows("employee", [("employee_id", "reports_to"), (1, None), (2, 1)]),
        "shopper": _rows("shopper", [("customer_id", "country"), (1, "USA"), (2, "USA"), (3, "Canada"),
                                     (4, "Canada"), (5, None), (6, "France")],
                         company=None, state=None, postal_code=None, phone=None, fax=None),
        "track": _rows("track", [("track_id", "name", "album_id", "genre_id", "composer"),
                                 (1, "Intro", 1, 1, None), (2, "Intro", 2, 2, "Kim"), (3, "Slow", 3, 3, ""),
                                 (4, "Loose", None, 1, None), (5, "Untagged", 3, None, "Lee"),
                                 (6, "Late", 3, 4, "Lee")]),
        "invoice": _rows("invoice", [("invoice_id", "customer_id", "invoice_date", "total"),
                                     (1, 1, ts("2018-05-31 10:00:00"), D("4.00")),
                                     (2, 1, ts("2021-05-31 10:00:00"), D("2.01")),
                                     (3, 2, ts("2021-02-28 10:00:00"), D("6.00")),
                                     (4, 3, ts("2021-02-28 09:59:59"), D("4.00")),
                                     (5, 5, ts("2020-02-10 00:00:00"), D("0.99")),
                                     (6, 6, ts("2021-05-01 00:00:00"), D("0.00"))]),
        "invoice_line": _rows("invoice_line", [("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"),
                                               (1, 1, 1, D("1.00"), 2), (2, 1, 2, D("2.00"), 1),
                                               (3, 2, 3, D("0.99"), 1), (4, 2, 4, D("1.02"), 1),
                                               (5, 3, 1, D("1.00"), 1), (6, 3, 5, D("5.00"), 1),
                                               (7, 4, 2, D("2.00"), 1), (8, 4, 6, D("2.00"), 1),
                                               (9, 5, 3, D("0.99"), 1)]),
    })


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_tracks_need_every_dimension(shop):
    assert rows(sales.top_tracks_in_market(shop)) == [
        ("Intro", "Rock", D("3.00"), 3), ("Intro", "Metal", D("2.00"), 1), ("Slow", "Jazz", D("0.99"), 1)]


def test_top_artist_ignores_genre(shop):
    assert rows(sales.top_artist_in_market(shop)) == [("Cedar", D("5.99"))]


def test_seasonality_pools_years(shop):
    assert rows(sales.monthly_seasonality(shop)) == [("February", 3, D("10.99")), ("May", 3, D("6.01"))]


def test_genre_share_is_exact(shop):
    assert rows(sales.genre_sales_share(shop)) == [
        ("Rock", D("50.08")), ("Metal", D("33.39")), ("Jazz", D("16.53"))]


def test_market_view_is_registered(spark, shop):
    sales.market_track_sales(shop)
    assert spark.table("market_track_sales").count() == 4


def test_artist_revenue_by_name(shop):
    assert rows(sales.artist_revenue_in_market(shop)) == [("Ash", D("3.00")), ("Birch", D("2.00")), ("Cedar", D("0.99"))]


def test_foreign_genre_ties_kept(shop):
    assert sorted(rows(sales.top_genre_per_foreign_country(shop))) == [
        ("Canada", "Blues", D("2.00"), 1), ("Canada", "Metal", D("2.00"), 1)]


def test_churn_rate_boundaries(shop):
    assert rows(lifecycle.churn_rate(shop)) == [(6, 3, D("50.00"))]


def test_inactive_customers_never_buyers_first(shop):
    assert [r.customer_id for r in lifecycle.inactive_customers(shop).collect()] == [4, 5, 3]


def test_tenure_cohorts_count_lines(shop):
    assert sorted(rows(lifecycle.tenure_cohort_comparison(shop))) == [
        ("Long-Term", D("4.00"), D("6.01"), D("1.50"), D("1.25")),
        ("New", D("1.67"), D("3.66"), D("2.00"), D("1.00"))]


def test_regional_churn(shop):
    got = sorted(rows(lifecycle.regional_churn(shop)), key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("Canada", 1, 1, D("100.00"), D("1.00"), D("4.00")),
                   ("USA", 2, 0, D("0.00"), D("1.50"), D("6.01")),
                   (None, 1, 1, D("100.00"), D("1.00"), D("0.99"))]


def test_churn_risk_counts_never_buyers_as_active(shop):
    got = sorted(rows(lifecycle.churn_risk_by_country(shop)), key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("Canada", 2, 1, D("0.50"), D("4.00"), D("50.00")),
                   ("France", 1, 0, D("1.00"), None, D("0.00")),
                   ("USA", 2, 0, D("1.50"), D("6.01"), D("0.00")),
                   (None, 1, 1, D("1.00"), D("0.99"), D("100.00"))]


def test_lifetime_value_rounds_half_up(shop):
    row = lifecycle.customer_lifetime_value(shop).where("customer_id = 1").first()
    assert (row.tenure_days, row.total_orders, row.total_spent, row.avg_order_value, row.is_churned) == (
        1096, 2, D("6.01"), D("3.01"), 0)


def test_genre_rank(shop):
    assert rows(sales.genre_rank_in_market(shop)) == [("Rock", D("3.00"), 1), ("Metal", D("2.00"), 2), ("Jazz", D("0.99"), 3)]


def test_genre_rank_ties_leave_a_gap(shop):
    assert sorted(rows(sales.genre_rank_in_market(shop, "Canada"))) == [("Blues", D("2.00"), 1), ("Metal", D("2.00"), 1)]


def test_top_album_per_genre_tells_equal_titles_apart(shop):
    found = sales.top_album_per_top_genre(shop).collect()
    assert sorted((r.genre_name, r.album_title, r.artist_name) for r in found) == [
        ("Jazz", "Live", "Cedar"), ("Metal", "Hits", "Birch"), ("Rock", "Hits", "Ash")]


def test_spend_per_customer_counts_buyers_only(shop):
    assert rows(sales.country_spend_per_customer(shop)) == [
        ("USA", 2, D("6.01"), D("3.50")), ("Canada", 1, D("4.00"), D("2.00")), (None, 1, D("0.99"), D("1.00"))]
