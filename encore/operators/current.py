"""Reports over current sales: each line once, with its invoice as last corrected.

The raw tables repeat lines that were delivered twice and keep every version of
an invoice.  These reports take each line id once and the newest version of
each invoice, so a repeated or corrected delivery never counts double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import month_start
from encore.functions.money import line_revenue, money_sum_or_zero
from encore.functions.ranking import keep_top_per_group
from encore.plans.curation import latest_invoice_versions
from encore.session import dealt
from encore.sources.store import Store

CHART_SIZE = 100
#: Tracks that are looked up without moving their lines.
BEST_SELLERS = 1000


def current_lines(store: Store) -> DataFrame:
    """Each line id once, with customer and date of its invoice's newest version; lines without an invoice drop out."""
    invoices = latest_invoice_versions(store.invoice.select("invoice_id", "customer_id", "invoice_date", "updated_at")).drop("updated_at")
    # Copies of a line name the same invoice, so this shuffle also serves the join.
    lines = dealt(store.invoice_line, "invoice_id").dropDuplicates(["invoice_id", "invoice_line_id"])
    return (lines.join(invoices, "invoice_id")
            .select("invoice_id", "customer_id", "invoice_date", "track_id", F.col("quantity").cast("long").alias("units"),
                    F.coalesce(line_revenue(), F.lit(0)).alias("revenue")))


def _genre_of_lines(store: Store) -> DataFrame:
    """All lines with the name of their track's genre, NULL if there is none.

    One best-seller can have a tenth of all lines.  So the ``BEST_SELLERS``
    most frequent tracks are looked up where their lines are, and only the
    other lines go to their track.
    """
    genres = (store.track.select("track_id", "genre_id")
              .join(store.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id", "left").select("track_id", "genre_name"))
    lines = store.invoice_line.select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
    best = (lines.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "track_id").limit(BEST_SELLERS).select("track_id", F.lit(True).alias("known"))
            .join(genres.withColumnRenamed("genre_name", "best_genre"), "track_id", "left"))
    known = F.col("known").isNotNull() | F.col("track_id").isNull()
    # Lines that need no lookup are spread by their own id; what they find there doesn't count.
    lines = (lines.join(F.broadcast(best), "track_id", "left")
             .select("invoice_line_id", "invoice_id", "unit_price", "quantity", "best_genre", known.alias("known"),
                     F.when(known, F.col("invoice_line_id")).otherwise(F.col("track_id")).alias("key")))
    others = dealt(genres.withColumnRenamed("track_id", "key"), "key", like=store.invoice_line)
    return (lines.join(others, "key", "left")
            .select("invoice_line_id", "invoice_id", "unit_price", "quantity",
                    F.when(F.col("known"), F.col("best_genre")).otherwise(F.col("genre_name")).alias("genre_name")))


def sales_dashboard_cube(store: Store) -> DataFrame:
    """Orders, buyers, units and revenue by month, customer country and genre, with every subtotal.

    ``all_months``, ``all_countries`` and ``all_genres`` are 1 where a row sums
    over that dimension.  An unknown or missing customer, track or genre gives
    NULL, never a lost line, so every level adds up to the grand total.

    Distinct orders and buyers are exact without a distinct count per level:
    sales are first reduced to one row per invoice and genre, one of which
    stands for the whole invoice, then to one per customer and level.  From
    there on a row is a buyer, and counting is adding.

    Lines move three times: to their track, to their invoice and to their
    customer.  All levels of a customer are added up where the customer is.
    """
    named = _genre_of_lines(store)
    sums = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    invoices = (latest_invoice_versions(store.invoice.select("invoice_id", "customer_id", "invoice_date", "updated_at"))
                .select("invoice_id", "customer_id", month_start("invoice_date").alias("month")))
    one_of_invoice = F.row_number().over(Window.partitionBy("invoice_id").orderBy("genre_name")) == 1
    sold = (dealt(named, "invoice_id", like=store.invoice_line).dropDuplicates(["invoice_id", "invoice_line_id"])
            .select("invoice_id", "genre_name", F.col("quantity").cast("long").alias("units"), F.coalesce(line_revenue(), F.lit(0)).alias("revenue"))
            .groupBy("invoice_id", "genre_name").agg(*sums)
            .join(invoices, "invoice_id")
            .select("customer_id", "month", "genre_name", one_of_invoice.cast("long").alias("invoices"), "units", "revenue"))

    by_genre = (dealt(sold, "customer_id", like=store.invoice_line).groupBy("customer_id", "month", "genre_name")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("invoices").alias("invoices"), *sums))
    steps = [F.struct((F.lit(None).cast("date") if months else F.col("month")).alias("month"),
                      (F.lit(None).cast("string") if genres_too else F.col("genre_name")).alias("genre_name"),
                      F.lit(months).alias("all_months"), F.lit(genres_too).alias("all_genres"),
                      F.col("invoices" if genres_too else "orders").alias("orders"))
             for months in (0, 1) for genres_too in (0, 1)]
    buyers = (by_genre.select("customer_id", F.explode(F.array(*steps)).alias("step"), "units", "revenue")
              .select("customer_id", "step.*", "units", "revenue")
              .groupBy("customer_id", "month", "genre_name", "all_months", "all_genres").agg(F.sum("orders").alias("orders"), *sums))
    shoppers = dealt(store.shopper.select("customer_id", "country"), "customer_id", like=store.invoice_line)
    levels = ["month", "country", "genre_name", "all_months", "all_countries", "all_genres"]
    by_country = (buyers.join(shoppers, "customer_id", "left").groupBy("month", "country", "genre_name", "all_months", "all_genres")
                  .agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("buyers"), *sums))
    places = F.array(F.struct("country", F.lit(0).alias("all_countries")),
                     F.struct(F.lit(None).cast("string").alias("country"), F.lit(1).alias("all_countries")))
    return (by_country.withColumn("place", F.explode(places)).drop("country").select("*", "place.*").groupBy(*levels)
            .agg(F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


CURRENT_LINES_SQL = """
  SELECT l.invoice_id, i.customer_id, i.invoice_date, l.track_id, l.quantity AS units,
         COALESCE(l.unit_price * l.quantity, 0) AS revenue
  FROM (SELECT DISTINCT * FROM invoice_line) l
  JOIN (SELECT DISTINCT * FROM invoice QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) = 1) i
    ON i.invoice_id = l.invoice_id
"""

SALES_DASHBOARD_CUBE_SQL = f"""
WITH s AS (
  SELECT l.*, CAST(date_trunc('month', l.invoice_date) AS DATE) AS month, c.country, g.name AS genre_name
  FROM ({CURRENT_LINES_SQL}) l LEFT JOIN shopper c ON c.customer_id = l.customer_id
  LEFT JOIN track t ON t.track_id = l.track_id LEFT JOIN genre g ON g.genre_id = t.genre_id)
SELECT month, country, genre_name, CAST(GROUPING(month) AS INTEGER) AS all_months,
       CAST(GROUPING(country) AS INTEGER) AS all_countries, CAST(GROUPING(genre_name) AS INTEGER) AS all_genres,
       COUNT(DISTINCT invoice_id) AS orders, COUNT(DISTINCT customer_id) AS buyers,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY CUBE (month, country, genre_name)
"""


def weekly_track_chart(store: Store, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` best-selling tracks of each week (from Monday), with their standing in earlier charts.

    Ranked by revenue, ties by track id.  ``previous_position`` looks at the
    calendar week before only; ``peak_position`` and ``weeks_on_chart`` at all
    charts so far.
    """
    week = F.to_date(F.date_trunc("week", F.to_date("invoice_date")))
    sold = (dealt(current_lines(store).withColumn("week", week), "week", "track_id").groupBy("week", "track_id")
            .agg(money_sum_or_zero("revenue").alias("total_sales"), F.sum("units").alias("total_quantity"))
            .join(dealt(store.track.select("track_id", F.col("name").alias("track_name")), "track_id", like=store.invoice_line), "track_id"))
    chart = keep_top_per_group(sold, ["week"], [F.desc("total_sales"), F.asc("track_id")], size)
    earlier = Window.partitionBy("track_id").orderBy("week")
    last_week = F.lag("week").over(earlier) == F.date_sub("week", 7)
    return chart.select("week", F.col("position").cast("int"), "track_id", "track_name", "total_sales", "total_quantity",
                        F.when(last_week, F.lag("position").over(earlier)).cast("int").alias("previous_position"),
                        F.min("position").over(earlier).cast("int").alias("peak_position"),
                        F.count(F.lit(1)).over(earlier).alias("weeks_on_chart"))


WEEKLY_TRACK_CHART_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('week', l.invoice_date) AS DATE) AS week, l.track_id, t.name AS track_name,
         CAST(SUM(l.revenue) AS DECIMAL(38,2)) AS total_sales, CAST(SUM(l.units) AS BIGINT) AS total_quantity
  FROM ({CURRENT_LINES_SQL}) l JOIN track t ON t.track_id = l.track_id GROUP BY 1, 2, 3),
c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week ORDER BY total_sales DESC, track_id) AS position FROM s
      QUALIFY position <= 100)
SELECT c.week, CAST(c.position AS INTEGER) AS position, c.track_id, c.track_name, c.total_sales, c.total_quantity,
       CAST(p.position AS INTEGER) AS previous_position,
       CAST((SELECT MIN(e.position) FROM c e WHERE e.track_id = c.track_id AND e.week <= c.week) AS INTEGER) AS peak_position,
       (SELECT COUNT(*) FROM c e WHERE e.track_id = c.track_id AND e.week <= c.week) AS weeks_on_chart
FROM c LEFT JOIN c p ON p.track_id = c.track_id AND p.week = c.week - 7
"""


def revenue_restatement_history(invoice: DataFrame) -> DataFrame:
    """Each sales month's invoices and revenue as they were known at the end of every later month.

    An invoice version counts from the month in which it was loaded (UTC) until
    a newer one replaces it.  So each version adds itself in its month of
    loading and takes away the version before it; these changes are summed per
    pair of months, and only then added up over time.  ``change`` is what a
    month of loading altered; NULL in a sales month's first row.
    """
    known = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)).cast("int")), "month")
    version = F.struct(month_start("invoice_date").alias("sales_month"), F.col("total"), F.col("updated_at"))
    versions = (invoice.select("invoice_id", "updated_at", known.alias("known_month"), version.alias("now"))
                .withColumn("before", F.lag("now").over(Window.partitionBy("invoice_id").orderBy("updated_at")))
                # Exact copies follow each other; the first stands for all.
                .where(F.col("before").isNull() | (F.col("before.updated_at") < F.col("updated_at"))))
    one = F.lit(1).cast("long")
    changes = F.array(F.struct("now.sales_month", one.alias("invoices"), F.col("now.total").alias("revenue")),
                      F.struct("before.sales_month", (-one).alias("invoices"), (-F.col("before.total")).alias("revenue")))
    moved = (versions.select("known_month", F.explode(changes).alias("change")).select("known_month", "change.*")
             .where(F.col("sales_month").isNotNull())
             .groupBy("sales_month", F.greatest("known_month", "sales_month").alias("known_month"))
             .agg(F.sum("invoices").alias("invoices"), F.sum("revenue").alias("revenue")))
    last = invoice.select(F.max(known)).scalar()
    months = (moved.select("sales_month").distinct().withColumn("last", last).where(F.col("sales_month") <= F.col("last"))
              .select("sales_month", F.explode(F.sequence("sales_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("known_month")))
    # One row per pair of months from here on.
    order = Window.partitionBy("sales_month").orderBy("known_month")
    so_far = (months.join(moved, ["sales_month", "known_month"], "left")
              .select("sales_month", "known_month", F.coalesce(F.sum("invoices").over(order), F.lit(0)).cast("long").alias("invoices"),
                      F.coalesce(F.sum("revenue").over(order), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    return so_far.withColumn("change", (F.col("revenue") - F.lag("revenue").over(order)).cast("decimal(38,2)"))


REVENUE_RESTATEMENT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT invoice_id, CAST(date_trunc('month', invoice_date) AS DATE) AS sales_month, total,
                  updated_at AT TIME ZONE 'UTC' AS loaded FROM invoice),
m AS (SELECT DISTINCT sales_month FROM v),
k AS (SELECT m.sales_month, CAST(u.known AS DATE) AS known_month FROM m,
      UNNEST(generate_series(CAST(m.sales_month AS TIMESTAMP), date_trunc('month', (SELECT MAX(loaded) FROM v)), INTERVAL 1 MONTH)) u(known)),
s AS (SELECT e.known_month, v.* FROM (SELECT DISTINCT known_month FROM k) e JOIN v ON v.loaded < e.known_month + INTERVAL 1 MONTH
      QUALIFY ROW_NUMBER() OVER (PARTITION BY e.known_month, v.invoice_id ORDER BY v.loaded DESC) = 1),
r AS (SELECT k.sales_month, k.known_month, COUNT(s.invoice_id) AS invoices,
             CAST(COALESCE(SUM(s.total), 0) AS DECIMAL(38,2)) AS revenue
      FROM k LEFT JOIN s ON s.sales_month = k.sales_month AND s.known_month = k.known_month GROUP BY 1, 2)
SELECT *, CAST(revenue - LAG(revenue) OVER (PARTITION BY sales_month ORDER BY known_month) AS DECIMAL(38,2)) AS change FROM r
"""
