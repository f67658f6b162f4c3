"""Upkeep jobs on made-up rows: what they write, and that a second run changes nothing."""

from collections import Counter
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from encore.plans import upkeep
from encore.sources.snapshots import latest_version
from encore.sources.store import SCHEMAS, load_store


def stored(spark, base, name):
    return spark.read.parquet(latest_version(spark, f"{base}/{name}"))


def rows(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.fixture(scope="module")
def shoppers(spark):
    def shopper(i, email, **own):
        values = {"first_name": f"F{i}", "last_name": "L", "address": "A", "city": "C", "email": email} | own
        return tuple(i if c == "customer_id" else values.get(c) for c in SCHEMAS["shopper"].fieldNames())

    return spark.createDataFrame([
        shopper(1, "ann@x.example", country="USA"), shopper(4, " Ann@X.example ", company="late", phone="4", country="usa "),
        shopper(3, "ANN@x.example", phone="3", country="United States"), shopper(5, "  ", country=" "), shopper(6, " ", country=None),
        shopper(7, "bo@x.example", country=" brazil"), shopper(8, "cy@x.example", country="Brazil"), shopper(9, "ÉVE@x.example"), shopper(10, "éve@x.example"),
    ], SCHEMAS["shopper"])


@pytest.fixture(scope="module")
def invoices(spark):
    given = [(1, 3, "2024-02-29 12:00:00", "USA"), (1, 3, "2024-02-29 12:00:00", "USA"), (2, 4, "2020-01-01 00:00:00", "brazil"), (3, None, "2020-01-01 00:00:00", None),
             (4, 77, "2019-01-01 00:00:00", "Brazil"), (5, 7, "2021-02-28 12:00:00", "Brazil "), (6, 8, "2021-02-28 11:59:59", "BRAZIL")]
    loaded = datetime(2024, 3, 1)
    return spark.createDataFrame([(i, c, datetime.fromisoformat(t), "street", "city", None, land, "zip", D("1.00"), loaded) for i, c, t, land in given], SCHEMAS["invoice"])


def test_accounts_merge_by_email_once(spark, scratch, shoppers, invoices):
    found = {r.customer_id: r for r in upkeep.merge_accounts(shoppers, invoices, f"{scratch}/a").collect()}
    assert {c: (r.accounts, r.invoices) for c, r in found.items()} == {1: (3, 3), 5: (1, 0), 6: (1, 0), 7: (1, 1), 8: (1, 1), 9: (2, 0)}
    assert (found[1].phone, found[1].company, found[1].email, found[1].country) == ("3", "late", "ann@x.example", "USA")
    assert rows(stored(spark, f"{scratch}/a", "replaced")) == Counter({(3, 1): 1, (4, 1): 1, (10, 9): 1})
    moved = stored(spark, f"{scratch}/a", "invoice")
    assert Counter(r.customer_id for r in moved.collect()) == Counter({1: 3, None: 1, 77: 1, 7: 1, 8: 1})
    customers = stored(spark, f"{scratch}/a", "customer")
    again = upkeep.merge_accounts(customers, moved, f"{scratch}/b")
    assert stored(spark, f"{scratch}/b", "replaced").count() == 0
    assert rows(again.drop("accounts", "invoices")) == rows(customers)


def test_lapsed_customers_lose_personal_data_only(spark, scratch, shoppers, invoices):
    found = {r.customer_id: r for r in upkeep.erase_lapsed(shoppers, invoices, f"{scratch}/a").collect()}
    # Three years before 29 February is the 28th, at the same time of day.
    assert {c for c, r in found.items() if r.erased} == {4, 8}
    assert (found[4].email, found[4].company, found[4].phone, found[4].country) == ("erased-4", None, None, "usa ")
    bills = stored(spark, f"{scratch}/a", "invoice")
    assert {(r.invoice_id, r.billing_address, r.billing_postal_code) for r in bills.collect() if r.billing_address == "Erased"} == {(2, "Erased", None), (6, "Erased", None)}
    assert bills.count() == 7 and bills.columns == invoices.columns
    customers = stored(spark, f"{scratch}/a", "customer")
    upkeep.erase_lapsed(customers, bills, f"{scratch}/b")
    assert rows(stored(spark, f"{scratch}/b", "customer")) == rows(customers) and rows(stored(spark, f"{scratch}/b", "invoice")) == rows(bills)


def test_countries_get_one_name(spark, scratch, shoppers, invoices):
    found = {r.stored_name: tuple(r)[1:] for r in upkeep.repair_country_names(shoppers, invoices, f"{scratch}/a").collect()}
    assert found == {"USA": ("USA", 1, 2), "usa ": ("USA", 1, 0), "United States": ("USA", 1, 0), " brazil": ("Brazil", 1, 0), "Brazil": ("Brazil", 1, 1),
                     "brazil": ("Brazil", 0, 1), "Brazil ": ("Brazil", 0, 1), "BRAZIL": ("Brazil", 0, 1)}
    customers, bills = stored(spark, f"{scratch}/a", "customer"), stored(spark, f"{scratch}/a", "invoice")
    assert {r.country for r in customers.collect()} == {"USA", "Brazil", " ", None}
    assert all(r.stored_name == r.standard_name for r in upkeep.repair_country_names(customers, bills, f"{scratch}/b").collect())


def test_release_years_come_from_first_editions(spark, scratch):
    album = spark.createDataFrame([(1, "Live", 1), (2, "Live", 2), (3, "Hits", None)], SCHEMAS["album"])
    feed = [(1, 1, "1999-12"), (2, 1, " 1987 "), (3, 1, "1950-02-29"), (4, 2, "2000-02-29"), (5, 2, "0000"), (6, 2, "1999\n"), (7, None, "1980"), (8, 9, "1980"), (9, 3, None),
            (10, 3, "unknown"), (11, 2, "1999-13"), (12, 2, "١٩٩٩")]
    found = upkeep.fill_release_years(album, spark.createDataFrame(feed, "release_id long, album_id long, release_date string"), scratch)
    assert {r.album_id: r.ReleaseYear for r in found.collect()} == {1: 1987, 2: 2000, 3: None}
    assert {r.release_id: r.reason for r in stored(spark, scratch, "rejected").collect()} == {
        3: "unusable date", 5: "unusable date", 6: "unusable date", 7: "no album id", 8: "unknown album", 9: "no date", 10: "unusable date", 11: "unusable date", 12: "unusable date"}


@pytest.mark.parametrize("waiting", [0, 2, 5, 40])
def test_support_fills_up_the_least_busy_agents(spark, scratch, waiting):
    staff = [(1, "Sales Support Agent"), (2, "Sales Support Agent"), (3, "Sales Support Agent"), (4, "Boss"), (5, "Sales Support Agent")]
    employee = spark.createDataFrame(staff, "employee_id long, title string")
    served = [1] * 6 + [2] * 3 + [4] * 9 + [5] * 3
    support = [(i, rep) for i, rep in enumerate(served)] + [(100, None), (101, 999)][:waiting]
    shopper = spark.createDataFrame([(i,) for i in (*range(len(served)), *range(100, 100 + waiting))], "customer_id long")
    table = spark.createDataFrame(support, "customer_id long, support_rep_id long")
    found = upkeep.reassign_support(shopper, table, employee, f"{scratch}/a")
    assert found.count() == len(served) + waiting
    assert {r.customer_id: r.support_rep_id for r in found.collect() if not r.reassigned} == dict(enumerate(served))
    loads = {a: sum(r.support_rep_id == a for r in found.collect()) for a in (1, 2, 3, 5)}
    new = {r.support_rep_id for r in found.collect() if r.reassigned}
    assert new <= set(loads) and all(loads[a] <= min(loads.values()) + 1 for a in new)
    assert upkeep.reassign_support(shopper, found.drop("reassigned"), employee, f"{scratch}/b").where("reassigned").count() == 0
    nobody = upkeep.reassign_support(shopper, table, employee.where("title = 'Boss'"), f"{scratch}/c").where("reassigned")
    assert nobody.where(F.col("support_rep_id").isNotNull()).count() == 0


def test_support_is_even_on_the_shop(spark, data_dir, scratch):
    store = load_store(spark, f"{data_dir}/sf0.001")
    support = spark.read.parquet(f"{data_dir}/sf0.001/shopper_support.parquet")
    found = upkeep.reassign_support(store.shopper, support, store.employee, scratch)
    loads = {r.support_rep_id: r["count"] for r in found.groupBy("support_rep_id").count().collect()}
    agents = [r.employee_id for r in store.employee.where("title = 'Sales Support Agent'").collect()]
    least = min(loads.get(a, 0) for a in agents)
    assert all(loads[r.support_rep_id] <= least + 1 for r in found.where("reassigned").select("support_rep_id").distinct().collect())
