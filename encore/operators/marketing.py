"""Whom to address, and with what: promotion audiences and differences in taste between markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.money import percent
from encore.functions.sqltext import percent_sql
from encore.operators.facts import catalogue_tracks, customers_in_market, invoice_lines, shopper_lines
from encore.operators.sales import HOME_MARKET, TOP_ALBUM_PER_TOP_GENRE_SQL, top_album_per_top_genre
from encore.session import dealt, settled
from encore.sources.store import Store


def promotion_audience(store: Store, market: str = HOME_MARKET, n_genres: int = 3) -> DataFrame:
    """Home-market customers who buy a promoted album's genre but have no track of the album.

    The albums are those of :func:`~encore.operators.sales.top_album_per_top_genre`.
    An album is every album row with its title and artist name; a NULL artist
    name equals NULL.  ``genre_spent`` is what the customer spent on the genre.
    """
    # One album per chosen genre: a handful of rows, safe to broadcast.
    promoted = settled(top_album_per_top_genre(store, market, n_genres).select("genre_name", "album_title", "artist_name"))
    chosen = F.broadcast(promoted.select(*(F.col(c).alias(f"of_{c}") for c in promoted.columns)))
    in_genre = (catalogue_tracks(store, genre=True).join(chosen, F.col("genre_name") == F.col("of_genre_name"))
                .select("track_id", "of_genre_name", F.lit(True).alias("in_genre")))
    in_album = (catalogue_tracks(store, artist=True)
                .join(chosen, (F.col("album_title") == F.col("of_album_title")) & F.col("artist_name").eqNullSafe(F.col("of_artist_name")))
                .select("track_id", "of_genre_name", F.lit(False).alias("in_genre")))
    bought = (invoice_lines(store, customers_in_market(store, market)).groupBy("customer_id", "track_id")
              .agg(F.sum(F.coalesce("revenue", F.lit(0))).alias("spent")))
    # A track of the album in the album's own genre comes twice: once for its price, once to rule its buyer out.
    audience = (bought.join(in_genre.union(in_album), "track_id").groupBy("of_genre_name", "customer_id")
                .agg(F.sum(F.when(F.col("in_genre"), F.col("spent"))).cast("decimal(38,2)").alias("genre_spent"), F.every("in_genre").alias("lacks_album"))
                .where("lacks_album"))
    return (audience.join(chosen, "of_genre_name").join(store.shopper.select("customer_id", "email"), "customer_id")
            .select(F.col("of_genre_name").alias("genre_name"), F.col("of_album_title").alias("album_title"),
                    F.col("of_artist_name").alias("artist_name"), "customer_id", "email", "genre_spent"))


PROMOTION_AUDIENCE_SQL = f"""
WITH p AS ({TOP_ALBUM_PER_TOP_GENRE_SQL}),
b AS (SELECT s.customer_id, s.email, t.track_id, t.genre_id, t.album_id, COALESCE(l.unit_price * l.quantity, 0) AS spent
      FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id JOIN invoice_line l ON l.invoice_id = i.invoice_id
      JOIN track t ON t.track_id = l.track_id WHERE s.country = 'USA'),
o AS (SELECT DISTINCT p.genre_name, b.customer_id FROM b JOIN album al ON al.album_id = b.album_id
      JOIN artist ar ON ar.artist_id = al.artist_id
      JOIN p ON p.album_title = al.title AND p.artist_name IS NOT DISTINCT FROM ar.name)
SELECT p.genre_name, p.album_title, p.artist_name, b.customer_id, b.email, CAST(SUM(b.spent) AS DECIMAL(38,2)) AS genre_spent
FROM b JOIN genre g ON g.genre_id = b.genre_id JOIN p ON p.genre_name = g.name
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.genre_name = p.genre_name AND o.customer_id = b.customer_id)
GROUP BY ALL
"""


def foreign_genre_preference(store: Store, market: str = HOME_MARKET) -> DataFrame:
    """Each genre's share of line revenue in every foreign country, beside its share in the home market.

    A country lists the genres sold there or at home; one not sold in a place
    has share 0 there.  A place without any revenue has NULL for all shares.
    """
    genres = catalogue_tracks(store, genre=True).select("track_id", "genre_name")
    sold = settled(dealt(shopper_lines(store, "country").where(F.col("country").isNotNull()), "country", "track_id").groupBy("country", "track_id")
                   .agg(F.sum(F.coalesce("revenue", F.lit(0))).alias("revenue"))
                   .join(genres, "track_id").groupBy("country", "genre_name").agg(F.sum("revenue").alias("revenue")))
    at_home = F.col("country") == market
    total = sold.groupBy("country").agg(F.sum("revenue").alias("total"))
    home = sold.where(at_home).select("genre_name", F.col("revenue").alias("home"))
    home_total = total.where(at_home).select("total").scalar()
    home_genres = F.coalesce(home.select(F.collect_list("genre_name")).scalar(), F.array().cast("array<string>"))
    abroad = sold.where(~at_home)
    listed = abroad.select("country", "genre_name").union(
        abroad.select("country").distinct().select("country", F.explode(home_genres))).distinct()
    zero = F.lit(0).cast("decimal(38,2)")
    shares = (listed.join(abroad, ["country", "genre_name"], "left").join(total, "country").join(home, "genre_name", "left")
              .select("country", "genre_name", percent(F.coalesce("revenue", zero), "total").alias("country_share_percent"),
                      percent(F.coalesce("home", zero), F.coalesce(home_total, zero)).alias("home_share_percent")))
    return shares.withColumn("difference_points", (F.col("country_share_percent") - F.col("home_share_percent")).cast("decimal(38,2)"))


FOREIGN_GENRE_PREFERENCE_SQL = f"""
WITH r AS (SELECT s.country, g.name AS genre_name, SUM(COALESCE(l.unit_price * l.quantity, 0)) AS revenue
           FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id JOIN invoice_line l ON l.invoice_id = i.invoice_id
           JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
           WHERE s.country IS NOT NULL GROUP BY 1, 2),
c AS (SELECT country, SUM(revenue) AS total FROM r GROUP BY 1),
h AS (SELECT genre_name, revenue FROM r WHERE country = 'USA'),
k AS (SELECT country, genre_name FROM r WHERE country <> 'USA'
      UNION SELECT c.country, h.genre_name FROM c CROSS JOIN h WHERE c.country <> 'USA'),
s AS (SELECT k.country, k.genre_name, {percent_sql("COALESCE(r.revenue, 0)", "c.total")} AS country_share_percent,
             {percent_sql("COALESCE(h.revenue, 0)", "COALESCE((SELECT total FROM c WHERE country = 'USA'), 0)")} AS home_share_percent
      FROM k JOIN c ON c.country = k.country LEFT JOIN r ON r.country = k.country AND r.genre_name = k.genre_name
      LEFT JOIN h ON h.genre_name = k.genre_name)
SELECT *, country_share_percent - home_share_percent AS difference_points FROM s
"""
