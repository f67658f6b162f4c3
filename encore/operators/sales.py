"""Sales and catalogue reports: best sellers, revenue by place and market shares.

Two revenues exist.  *Invoiced* revenue sums the invoice header ``total`` and
uses billing geography; *line* revenue sums ``unit_price x quantity`` and uses
the customer's country.  Each function says which one it reports.  Tables are
read as given: repeated rows and repeated invoice versions count again, as a
join would count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.money import SUM_TYPE, exact_ratio, money_sum, percent
from encore.functions.ranking import keep_top_per_group, top_rows
from encore.functions.sqltext import percent_sql, ratio_sql
from encore.operators.facts import catalogue_tracks, customers_in_market, invoice_lines, shopper_lines
from encore.session import dealt
from encore.sources.store import Store

HOME_MARKET = "USA"

# ---------------------------------------------------------------------------
# The home-market line view


def _named(df: DataFrame, view_name: str | None) -> DataFrame:
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def _market_lines_with_id(store: Store, market: str) -> DataFrame:
    inv = store.invoice.select("invoice_id", "customer_id").join(customers_in_market(store, market), "customer_id")
    return (store.invoice_line
            .select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
            .join(inv, "invoice_id")
            .withColumn("revenue", F.col("unit_price") * F.col("quantity")))


def market_track_sales(store: Store, market: str = HOME_MARKET,
                       view_name: str | None = "market_track_sales") -> DataFrame:
    """Home-market sales lines with track, genre and artist names.

    One row per inner-join combination of line, invoice, shopper (country equal
    to ``market`` byte for byte), track, genre, album and artist; lines whose
    track, genre, album or artist is NULL or missing drop out.  When
    ``view_name`` is given the result is also registered as a temporary view,
    the reusable base of the market share and ranking reports.
    """
    tracks = catalogue_tracks(store, genre=True, artist=True)
    out = (_market_lines_with_id(store, market).join(tracks, "track_id")
           .select("invoice_line_id", "revenue", "track_id", "track_name", "genre_name", "artist_name"))
    return _named(out, view_name)


MARKET_TRACK_SALES_SQL = """
SELECT l.invoice_line_id, l.unit_price * l.quantity AS revenue, l.track_id,
       t.name AS track_name, g.name AS genre_name, ar.name AS artist_name
FROM invoice_line l
JOIN invoice i ON i.invoice_id = l.invoice_id
JOIN shopper s ON s.customer_id = i.customer_id
JOIN track t ON t.track_id = l.track_id
JOIN genre g ON g.genre_id = t.genre_id
JOIN album al ON al.album_id = t.album_id
JOIN artist ar ON ar.artist_id = al.artist_id
WHERE s.country = 'USA'
"""

# ---------------------------------------------------------------------------
# Best sellers in the home market


def top_tracks_in_market(store: Store, market: str = HOME_MARKET, n: int = 5) -> DataFrame:
    """The ``n`` home-market tracks with the most line revenue, with their genre.

    Grouped by track id; a track counts only if its genre, album and artist
    exist.  Highest ``total_sales`` first (NULL lowest), ties by smaller id.
    """
    per_track = (invoice_lines(store, customers_in_market(store, market))
                 .groupBy("track_id")
                 .agg(F.sum("revenue").alias("total_sales"), F.sum("quantity").alias("total_quantity")))
    tracks = catalogue_tracks(store, genre=True, artist=True)
    ranked = per_track.join(tracks, "track_id")
    return (top_rows(ranked, n, [F.desc_nulls_last("total_sales"), F.asc("track_id")])
            .select("track_name", "genre_name",
                    F.col("total_sales").cast(SUM_TYPE).alias("total_sales"),
                    F.col("total_quantity").cast("bigint").alias("total_quantity")))


TOP_TRACKS_IN_MARKET_SQL = """
SELECT t.name AS track_name, g.name AS genre_name,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS total_sales,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
FROM invoice_line l
JOIN invoice i ON i.invoice_id = l.invoice_id
JOIN shopper s ON s.customer_id = i.customer_id
JOIN track t ON t.track_id = l.track_id
JOIN genre g ON g.genre_id = t.genre_id
JOIN album al ON al.album_id = t.album_id
JOIN artist ar ON ar.artist_id = al.artist_id
WHERE s.country = 'USA'
GROUP BY t.track_id, t.name, g.name
ORDER BY total_sales DESC NULLS LAST, t.track_id
LIMIT 5
"""


def top_artist_in_market(store: Store, market: str = HOME_MARKET, n: int = 1) -> DataFrame:
    """The ``n`` artists with the most home-market line revenue, ties by smaller id.

    Genre is not joined, so lines of tracks without a genre count.
    """
    per_track = (invoice_lines(store, customers_in_market(store, market))
                 .groupBy("track_id").agg(F.sum("revenue").alias("revenue")))
    tracks = catalogue_tracks(store, artist=True)
    per_artist = (per_track.join(tracks, "track_id")
                  .groupBy("artist_id", "artist_name")
                  .agg(F.sum("revenue").alias("total_sales")))
    return (top_rows(per_artist, n, [F.desc_nulls_last("total_sales"), F.asc("artist_id")])
            .select("artist_name", F.col("total_sales").cast(SUM_TYPE).alias("total_sales")))


TOP_ARTIST_IN_MARKET_SQL = """
SELECT ar.name AS artist_name, CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS total_sales
FROM invoice_line l
JOIN invoice i ON i.invoice_id = l.invoice_id
JOIN shopper s ON s.customer_id = i.customer_id
JOIN track t ON t.track_id = l.track_id
JOIN album al ON al.album_id = t.album_id
JOIN artist ar ON ar.artist_id = al.artist_id
WHERE s.country = 'USA'
GROUP BY ar.artist_id, ar.name
ORDER BY total_sales DESC NULLS LAST, ar.artist_id
LIMIT 1
"""

# ---------------------------------------------------------------------------
# Invoiced revenue by billing place and by month


def _invoiced(invoice: DataFrame, keys: dict[str, str]) -> DataFrame:
    return (invoice.groupBy(*[F.col(src).alias(dst) for dst, src in keys.items()])
            .agg(F.count(F.lit(1)).alias("num_invoices"), money_sum("total").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


def revenue_by_country(store: Store) -> DataFrame:
    """Invoice rows and invoiced revenue per billing country (NULL a group)."""
    return _invoiced(store.invoice, {"country": "billing_country"})


def revenue_by_state(store: Store) -> DataFrame:
    """Invoice rows and invoiced revenue per billing country and state."""
    return _invoiced(store.invoice, {"country": "billing_country", "state": "billing_state"})


def revenue_by_city(store: Store) -> DataFrame:
    """Invoice rows and invoiced revenue per billing country, state and city."""
    return _invoiced(store.invoice, {"country": "billing_country", "state": "billing_state",
                                     "city": "billing_city"})


REVENUE_BY_COUNTRY_SQL = """
SELECT billing_country AS country, COUNT(*) AS num_invoices,
       CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM invoice GROUP BY billing_country ORDER BY total_revenue DESC
"""

REVENUE_BY_STATE_SQL = """
SELECT billing_country AS country, billing_state AS state, COUNT(*) AS num_invoices,
       CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM invoice GROUP BY billing_country, billing_state ORDER BY total_revenue DESC
"""

REVENUE_BY_CITY_SQL = """
SELECT billing_country AS country, billing_state AS state, billing_city AS city,
       COUNT(*) AS num_invoices, CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM invoice GROUP BY billing_country, billing_state, billing_city ORDER BY total_revenue DESC
"""


def billing_revenue_rollup(store: Store) -> DataFrame:
    """Invoiced revenue at city, state, country and grand-total level in one result.

    One ``rollup`` pass; ``grouping_id`` tells a subtotal's NULL apart from a
    NULL that is a real group value.
    """
    agg = (store.invoice
           .rollup(F.col("billing_country").alias("country"), F.col("billing_state").alias("state"),
                   F.col("billing_city").alias("city"))
           .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("num_invoices"),
                money_sum("total").alias("total_revenue")))
    level = (F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state")
             .when(F.col("gid") == 3, "country").otherwise("total"))
    return agg.select(level.alias("level"), "country", "state", "city", "num_invoices", "total_revenue")


BILLING_REVENUE_ROLLUP_SQL = """
SELECT CASE GROUPING(billing_country, billing_state, billing_city)
         WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       billing_country AS country, billing_state AS state, billing_city AS city,
       COUNT(*) AS num_invoices, CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM invoice
GROUP BY ROLLUP (billing_country, billing_state, billing_city)
"""

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def monthly_seasonality(store: Store) -> DataFrame:
    """Invoice rows and invoiced revenue per calendar month, all years pooled.

    At most twelve rows, named in full, in calendar order.
    """
    agg = (store.invoice.groupBy(F.month("invoice_date").alias("m"))
           .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("total").alias("total_revenue")))
    names = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.col("m"))
    return agg.orderBy("m").select(names.alias("month"), "total_orders", "total_revenue")


MONTHLY_SEASONALITY_SQL = """
SELECT strftime(MIN(invoice_date), '%B') AS month, COUNT(*) AS total_orders,
       CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM invoice GROUP BY month(invoice_date) ORDER BY month(invoice_date)
"""


def monthly_revenue_by_year(store: Store) -> DataFrame:
    """Invoice rows and invoiced revenue per calendar year and month number."""
    return (store.invoice
            .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"), money_sum("total").alias("revenue"))
            .orderBy("year", "month"))


MONTHLY_REVENUE_BY_YEAR_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       COUNT(*) AS invoices, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM invoice GROUP BY 1, 2 ORDER BY 1, 2
"""


def cumulative_monthly_revenue(store: Store) -> DataFrame:
    """Invoiced revenue per month (first day) with its running total.

    The running sum is a window over the per-month result, a few hundred rows,
    so its single partition is cheap.
    """
    monthly = (store.invoice.groupBy(F.trunc(F.to_date("invoice_date"), "month").alias("month"))
               .agg(money_sum("total").alias("revenue")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "revenue",
                          F.sum("revenue").over(running).cast(SUM_TYPE).alias("cumulative_revenue"))


CUMULATIVE_MONTHLY_REVENUE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
                  CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
           FROM invoice GROUP BY 1)
SELECT month, revenue,
       CAST(SUM(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_revenue
FROM m
"""


def yearly_growth_by_country(store: Store) -> DataFrame:
    """Invoiced revenue per billing country and year with year-over-year change.

    ``previous_revenue`` is the same country's revenue in the calendar year
    before (NULL if it had none); growth is NULL when there is no base.
    """
    yearly = (store.invoice
              .groupBy(F.col("billing_country").alias("country"), F.year("invoice_date").alias("year"))
              .agg(money_sum("total").alias("revenue")))
    prev = yearly.select(F.col("country").alias("prev_country"), (F.col("year") + 1).alias("prev_year"),
                         F.col("revenue").alias("previous_revenue"))
    joined = yearly.join(prev, (F.col("year") == F.col("prev_year"))
                         & F.col("country").eqNullSafe(F.col("prev_country")), "left")
    growth = percent(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue"))
    return joined.select("country", F.col("year").cast("int"), "revenue", "previous_revenue",
                         growth.alias("growth_percent"))


YEARLY_GROWTH_BY_COUNTRY_SQL = f"""
WITH y AS (SELECT billing_country AS country, CAST(year(invoice_date) AS INTEGER) AS year,
                  CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
           FROM invoice GROUP BY 1, 2)
SELECT a.country, a.year, a.revenue, b.revenue AS previous_revenue,
       {percent_sql('a.revenue - b.revenue', 'b.revenue')} AS growth_percent
FROM y a LEFT JOIN y b ON b.country IS NOT DISTINCT FROM a.country AND b.year = a.year - 1
"""

# ---------------------------------------------------------------------------
# Home-market genre and artist shares (on the market view)


def genre_sales_share(store: Store, market: str = HOME_MARKET) -> DataFrame:
    """Each genre name's percentage of home-market line revenue, exact, 2 places.

    The grand total is a window over the per-genre result, so the view is
    read once.
    """
    per_genre = (market_track_sales(store, market, view_name=None)
                 .groupBy("genre_name").agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_genre.select("genre_name", percent(F.col("revenue"), total).alias("genre_percentage"))
            .orderBy(F.desc_nulls_last("genre_percentage")))


GENRE_SALES_SHARE_SQL = f"""
WITH v AS ({MARKET_TRACK_SALES_SQL}),
g AS (SELECT genre_name, SUM(revenue) AS revenue FROM v GROUP BY genre_name)
SELECT genre_name, {percent_sql('revenue', '(SELECT SUM(revenue) FROM v)')} AS genre_percentage
FROM g ORDER BY genre_percentage DESC
"""


def artist_revenue_in_market(store: Store, market: str = HOME_MARKET) -> DataFrame:
    """Home-market line revenue per artist name (namesakes merge), highest first."""
    return (market_track_sales(store, market, view_name=None)
            .groupBy("artist_name").agg(money_sum("revenue").alias("artist_revenue"))
            .orderBy(F.desc_nulls_last("artist_revenue")))


ARTIST_REVENUE_IN_MARKET_SQL = f"""
WITH v AS ({MARKET_TRACK_SALES_SQL})
SELECT artist_name, CAST(SUM(revenue) AS DECIMAL(38,2)) AS artist_revenue
FROM v GROUP BY artist_name ORDER BY artist_revenue DESC
"""


def genre_rank_in_market(store: Store, market: str = HOME_MARKET) -> DataFrame:
    """Genre names ranked by rounded home-market line revenue; ties share a rank."""
    per_genre = (market_track_sales(store, market, view_name=None)
                 .groupBy("genre_name").agg(F.round(money_sum("revenue"), 2).alias("total_revenue")))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_revenue")))
    return (per_genre.select("genre_name", F.col("total_revenue").cast(SUM_TYPE).alias("total_revenue"),
                             rank.cast("int").alias("genre_rank"))
            .orderBy(F.desc_nulls_last("total_revenue")))


GENRE_RANK_IN_MARKET_SQL = f"""
WITH v AS ({MARKET_TRACK_SALES_SQL}),
g AS (SELECT genre_name, CAST(ROUND(SUM(revenue), 2) AS DECIMAL(38,2)) AS total_revenue
      FROM v GROUP BY genre_name)
SELECT genre_name, total_revenue,
       CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS genre_rank
FROM g ORDER BY total_revenue DESC
"""


def top_album_per_top_genre(store: Store, market: str = HOME_MARKET, n_genres: int = 3) -> DataFrame:
    """For the top home-market genres, the album with the most revenue in each.

    Step 1 ranks genre names by home-market line revenue over tracks with a
    genre (album not required) and keeps ``n_genres``, ties by name.  Step 2
    sums revenue per (genre, album title, artist name) over tracks with genre,
    album and artist, restricted to those genres, and keeps the best album per
    genre (ties by title, then artist, NULLs last).  The chosen genres are a
    bounded handful of rows, so they are broadcast into the semi-join.
    """
    per_track = (invoice_lines(store, customers_in_market(store, market))
                 .groupBy("track_id").agg(F.sum("revenue").alias("revenue")))
    genre_tracks = catalogue_tracks(store, genre=True)
    per_genre = (per_track.join(genre_tracks, "track_id")
                 .groupBy("genre_name").agg(F.sum("revenue").alias("revenue")))
    top_genres = top_rows(per_genre, n_genres, [F.desc_nulls_last("revenue"), F.asc("genre_name")]).select("genre_name")
    full_tracks = (catalogue_tracks(store, genre=True, artist=True)
                   .join(F.broadcast(top_genres), "genre_name", "left_semi"))
    per_album = (per_track.join(full_tracks, "track_id")
                 .groupBy("genre_name", "album_title", "artist_name")
                 .agg(money_sum("revenue").alias("revenue")))
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("album_title"), F.asc_nulls_last("artist_name")]
    best = keep_top_per_group(per_album, ["genre_name"], order, 1, name="rn")
    return best.select("genre_name", "album_title", "artist_name", "revenue", F.col("rn").cast("int"))


TOP_ALBUM_PER_TOP_GENRE_SQL = """
WITH ml AS (
  SELECT l.track_id, l.unit_price * l.quantity AS revenue
  FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN shopper s ON s.customer_id = i.customer_id WHERE s.country = 'USA'),
tg AS (
  SELECT g.name AS genre_name FROM ml JOIN track t ON t.track_id = ml.track_id
  JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY g.name ORDER BY SUM(ml.revenue) DESC NULLS LAST, g.name LIMIT 3),
pa AS (
  SELECT g.name AS genre_name, al.title AS album_title, ar.name AS artist_name,
         CAST(SUM(ml.revenue) AS DECIMAL(38,2)) AS revenue
  FROM ml JOIN track t ON t.track_id = ml.track_id JOIN genre g ON g.genre_id = t.genre_id
  JOIN album al ON al.album_id = t.album_id JOIN artist ar ON ar.artist_id = al.artist_id
  WHERE g.name IN (SELECT genre_name FROM tg)
  GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre_name ORDER BY revenue DESC NULLS LAST,
                                   album_title ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn FROM pa)
SELECT genre_name, album_title, artist_name, revenue, CAST(rn AS INTEGER) AS rn FROM r WHERE rn = 1
"""

# ---------------------------------------------------------------------------
# Line revenue by customer country


def top_genre_per_foreign_country(store: Store, market: str = HOME_MARKET) -> DataFrame:
    """The best genre name by rounded line revenue in each non-home country, ties kept.

    Countries differing from ``market`` in any byte count as foreign; NULL
    countries are left out.
    """
    foreign = store.shopper.where(F.col("country").isNotNull() & (F.col("country") != F.lit(market)))
    per_track = (invoice_lines(store, foreign.select("customer_id", "country"))
                 .groupBy("country", "track_id").agg(F.sum("revenue").alias("revenue")))
    per_genre = (per_track.join(catalogue_tracks(store, genre=True), "track_id")
                 .groupBy("country", "genre_name")
                 .agg(F.round(money_sum("revenue"), 2).cast(SUM_TYPE).alias("total_revenue")))
    best = keep_top_per_group(per_genre, ["country"], [F.desc_nulls_last("total_revenue")], 1,
                              name="genre_rank", with_ties=True)
    return (best.select("country", "genre_name", "total_revenue", F.col("genre_rank").cast("int"))
            .orderBy("country", "genre_name"))


TOP_GENRE_PER_FOREIGN_COUNTRY_SQL = """
WITH cg AS (
  SELECT s.country, g.name AS genre_name,
         CAST(ROUND(SUM(l.unit_price * l.quantity), 2) AS DECIMAL(38,2)) AS total_revenue
  FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN shopper s ON s.customer_id = i.customer_id
  JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
  WHERE s.country IS NOT NULL AND s.country <> 'USA'
  GROUP BY s.country, g.name),
r AS (SELECT *, RANK() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST) AS genre_rank FROM cg)
SELECT country, genre_name, total_revenue, CAST(genre_rank AS INTEGER) AS genre_rank
FROM r WHERE genre_rank = 1 ORDER BY country
"""


def country_spend_per_customer(store: Store) -> DataFrame:
    """Per customer country: buyers, line spend per buyer and tracks per buyer.

    Lines are summed per customer first, so the country step counts rows
    instead of running a distinct aggregate.
    """
    per_customer = (shopper_lines(store, "country")
                    .groupBy("customer_id", "country")
                    .agg(F.sum("revenue").alias("spent"), F.sum("quantity").alias("tracks")))
    per_country = (per_customer.groupBy("country")
                   .agg(F.count(F.lit(1)).alias("total_customers"),
                        F.sum("spent").alias("spent"), F.sum("tracks").alias("tracks")))
    return (per_country.select(
        "country", "total_customers",
        exact_ratio("spent", "total_customers").alias("avg_spent_per_customer"),
        exact_ratio("tracks", "total_customers").alias("avg_tracks_per_customer"))
        .orderBy(F.desc_nulls_last("avg_spent_per_customer")))


COUNTRY_SPEND_PER_CUSTOMER_SQL = f"""
WITH c AS (
  SELECT s.customer_id, s.country, SUM(l.unit_price * l.quantity) AS spent, SUM(l.quantity) AS tracks
  FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id
  JOIN invoice_line l ON l.invoice_id = i.invoice_id
  GROUP BY s.customer_id, s.country)
SELECT country, COUNT(*) AS total_customers,
       {ratio_sql('SUM(spent)', 'COUNT(*)')} AS avg_spent_per_customer,
       {ratio_sql('SUM(tracks)', 'COUNT(*)')} AS avg_tracks_per_customer
FROM c GROUP BY country ORDER BY avg_spent_per_customer DESC
"""


def genre_country_revenue(store: Store) -> DataFrame:
    """Line revenue, quantity and buyers for every (customer country, genre name).

    Lines are reduced to (customer, track) before the catalogue join, and to
    (customer, country, genre) before counting buyers, so the distinct count
    becomes a plain count.
    """
    per_track = (dealt(shopper_lines(store, "country"), "customer_id")
                 .groupBy("customer_id", "country", "track_id")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    per_customer_genre = (per_track.join(catalogue_tracks(store, genre=True), "track_id")
                          .groupBy("country", "genre_name", "customer_id")
                          .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    return (per_customer_genre.groupBy("country", "genre_name")
            .agg(money_sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("buyers")))


GENRE_COUNTRY_REVENUE_SQL = """
SELECT s.country, g.name AS genre_name, CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity, COUNT(DISTINCT s.customer_id) AS buyers
FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id
JOIN invoice_line l ON l.invoice_id = i.invoice_id
JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
GROUP BY s.country, g.name
"""


def top_tracks_per_country(store: Store, n: int = 5) -> DataFrame:
    """The ``n`` tracks with the most line revenue in every customer country.

    NULL countries are left out; NULL revenue ranks lowest; ties by smaller
    track id.  The rank filter becomes a ``WindowGroupLimit`` on both sides of
    the shuffle, so a large country ships only its leading rows.
    """
    shoppers = store.shopper.where(F.col("country").isNotNull()).select("customer_id", "country")
    per_track = (dealt(invoice_lines(store, shoppers), "country", "track_id")
                 .groupBy("country", "track_id")
                 .agg(F.sum("revenue").alias("total_sales"), F.sum("quantity").alias("total_quantity")))
    named = per_track.join(catalogue_tracks(store), "track_id")
    best = keep_top_per_group(named, ["country"], [F.desc_nulls_last("total_sales"), F.asc("track_id")], n)
    return best.select("country", "track_id", "track_name",
                       F.col("total_sales").cast(SUM_TYPE).alias("total_sales"),
                       F.col("total_quantity").cast("bigint").alias("total_quantity"),
                       F.col("position").cast("int"))


TOP_TRACKS_PER_COUNTRY_SQL = """
WITH ct AS (
  SELECT s.country, t.track_id, t.name AS track_name,
         CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS total_sales,
         CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
  FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id
  JOIN invoice_line l ON l.invoice_id = i.invoice_id JOIN track t ON t.track_id = l.track_id
  WHERE s.country IS NOT NULL GROUP BY s.country, t.track_id, t.name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_sales DESC NULLS LAST, track_id) AS position FROM ct)
SELECT country, track_id, track_name, total_sales, total_quantity, CAST(position AS INTEGER) AS position
FROM r WHERE position <= 5
"""


def top_artist_per_country(store: Store) -> DataFrame:
    """The artist with the most line revenue in every customer country, ties by smaller id."""
    shoppers = store.shopper.where(F.col("country").isNotNull()).select("customer_id", "country")
    per_track = (dealt(invoice_lines(store, shoppers), "country", "track_id")
                 .groupBy("country", "track_id").agg(F.sum("revenue").alias("revenue")))
    per_artist = (per_track.join(catalogue_tracks(store, artist=True), "track_id")
                  .groupBy("country", "artist_id", "artist_name")
                  .agg(F.sum("revenue").alias("total_sales")))
    best = keep_top_per_group(per_artist, ["country"], [F.desc_nulls_last("total_sales"), F.asc("artist_id")], 1)
    return best.select("country", "artist_id", "artist_name", F.col("total_sales").cast(SUM_TYPE))


TOP_ARTIST_PER_COUNTRY_SQL = """
WITH ca AS (
  SELECT s.country, ar.artist_id, ar.name AS artist_name,
         CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS total_sales
  FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id
  JOIN invoice_line l ON l.invoice_id = i.invoice_id JOIN track t ON t.track_id = l.track_id
  JOIN album al ON al.album_id = t.album_id JOIN artist ar ON ar.artist_id = al.artist_id
  WHERE s.country IS NOT NULL GROUP BY s.country, ar.artist_id, ar.name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_sales DESC NULLS LAST, artist_id) AS rn FROM ca)
SELECT country, artist_id, artist_name, total_sales FROM r WHERE rn = 1
"""


def genre_trend_by_year(store: Store) -> DataFrame:
    """Line revenue per (calendar year, genre name) and its share of the year."""
    per_track = (invoice_lines(store)
                 .groupBy(F.year("invoice_date").alias("year"), "track_id")
                 .agg(F.sum("revenue").alias("revenue")))
    per_genre = (per_track.join(catalogue_tracks(store, genre=True), "track_id")
                 .groupBy("year", "genre_name").agg(money_sum("revenue").alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_genre.select(F.col("year").cast("int"), "genre_name", "revenue",
                            percent(F.col("revenue"), year_total).alias("share_percent"))


GENRE_TREND_BY_YEAR_SQL = f"""
WITH yg AS (
  SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, g.name AS genre_name,
         CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
  FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY 1, 2)
SELECT year, genre_name, revenue,
       {percent_sql('revenue', 'SUM(revenue) OVER (PARTITION BY year)')} AS share_percent
FROM yg
"""


def composer_revenue(store: Store) -> DataFrame:
    """Line revenue per composer credit; a missing composer is reported as 'Unknown'.

    Lines are reduced per track first; the credit text is grouped exactly.
    """
    per_track = (store.invoice_line.groupBy("track_id")
                 .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                      F.sum("quantity").alias("quantity")))
    tracks = store.track.select("track_id", F.coalesce("composer", F.lit("Unknown")).alias("composer"))
    return (per_track.join(tracks, "track_id")
            .groupBy("composer")
            .agg(F.count(F.lit(1)).alias("tracks_sold"), F.sum("quantity").cast("bigint").alias("quantity"),
                 money_sum("revenue").alias("revenue")))


COMPOSER_REVENUE_SQL = """
SELECT COALESCE(t.composer, 'Unknown') AS composer, COUNT(DISTINCT t.track_id) AS tracks_sold,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM invoice_line l JOIN track t ON t.track_id = l.track_id
GROUP BY 1
"""


def unsold_tracks(store: Store) -> DataFrame:
    """Catalogue tracks that appear on no invoice line (an anti-join)."""
    sold = store.invoice_line.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    return (store.track.join(sold, "track_id", "left_anti")
            .select("track_id", "name", "album_id", "genre_id"))


UNSOLD_TRACKS_SQL = """
SELECT track_id, name, album_id, genre_id FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id)
"""


def price_point_revenue(store: Store) -> DataFrame:
    """Lines, units and revenue at each unit price charged (NULL price a group)."""
    return (store.invoice_line.groupBy("unit_price")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
                 money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue")))


PRICE_POINT_REVENUE_SQL = """
SELECT unit_price, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS revenue
FROM invoice_line GROUP BY unit_price
"""


def artist_catalog_summary(store: Store) -> DataFrame:
    """Per artist row: albums, tracks and total playing time in the catalogue."""
    per_album = (store.track.where(F.col("album_id").isNotNull())
                 .groupBy("album_id")
                 .agg(F.count(F.lit(1)).alias("tracks"), F.sum("milliseconds").alias("ms")))
    per_artist = (store.album.where(F.col("artist_id").isNotNull())
                  .select("album_id", "artist_id")
                  .join(per_album, "album_id", "left")
                  .groupBy("artist_id")
                  .agg(F.count(F.lit(1)).alias("albums"), F.sum("tracks").alias("tracks"),
                       F.sum("ms").alias("ms")))
    return (store.artist.join(per_artist, "artist_id", "left")
            .select("artist_id", "name",
                    F.coalesce("albums", F.lit(0)).cast("bigint").alias("albums"),
                    F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
                    F.coalesce("ms", F.lit(0)).cast("bigint").alias("total_milliseconds")))


ARTIST_CATALOG_SUMMARY_SQL = """
SELECT ar.artist_id, ar.name,
       (SELECT COUNT(*) FROM album al WHERE al.artist_id = ar.artist_id) AS albums,
       (SELECT COUNT(*) FROM track t JOIN album al ON al.album_id = t.album_id
        WHERE al.artist_id = ar.artist_id) AS tracks,
       CAST(COALESCE((SELECT SUM(t.milliseconds) FROM track t JOIN album al ON al.album_id = t.album_id
        WHERE al.artist_id = ar.artist_id), 0) AS BIGINT) AS total_milliseconds
FROM artist ar
"""


# Track-length bands in minutes: lower bound inclusive, upper bound exclusive.
LENGTH_BANDS = ((0, 2, "under 2 min"), (2, 4, "2-4 min"), (4, 6, "4-6 min"), (6, 10, "6-10 min"),
                (10, None, "10 min and over"))


def _length_band(ms):
    band = F.lit(None).cast("string")
    for low, high, label in reversed(LENGTH_BANDS):
        cond = ms >= low * 60_000 if high is None else (ms >= low * 60_000) & (ms < high * 60_000)
        band = F.when(cond, label).otherwise(band)
    return band


def track_length_revenue(store: Store) -> DataFrame:
    """Line revenue, units and distinct tracks sold per track-length band.

    Shows whether long recordings (live sets, hour-long tracks) earn their
    catalogue space.  Lines are summed per track before the catalogue join.
    """
    per_track = (store.invoice_line.groupBy("track_id")
                 .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                      F.sum("quantity").alias("quantity")))
    tracks = store.track.select("track_id", _length_band(F.col("milliseconds")).alias("length_band"))
    return (per_track.join(tracks, "track_id").groupBy("length_band")
            .agg(F.count(F.lit(1)).alias("tracks_sold"), F.sum("quantity").cast("bigint").alias("quantity"),
                 money_sum("revenue").alias("revenue")))


TRACK_LENGTH_REVENUE_SQL = """
SELECT CASE WHEN t.milliseconds < 120000 THEN 'under 2 min' WHEN t.milliseconds < 240000 THEN '2-4 min'
            WHEN t.milliseconds < 360000 THEN '4-6 min' WHEN t.milliseconds < 600000 THEN '6-10 min'
            ELSE '10 min and over' END AS length_band,
       COUNT(DISTINCT t.track_id) AS tracks_sold, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM invoice_line l JOIN track t ON t.track_id = l.track_id GROUP BY 1
"""
