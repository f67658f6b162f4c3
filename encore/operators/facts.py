"""Shared fact-table joins.

Sales exist at two grains: the invoice header (``total``) and the invoice
line (``unit_price x quantity``).  Analyses join the same tables in different
combinations, and a dimension join that projects nothing still filters lines
whose key is NULL or dangling, so each caller says which dimensions it needs.

Dimension keys are unique, so aggregating lines on a key first and joining the
dimension afterwards gives the same result as joining first; it moves far
fewer rows through the dimension joins and is the form used throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.money import line_revenue
from encore.session import dealt
from encore.sources.store import Store


def customers_in_market(store: Store, market: str) -> DataFrame:
    """Shoppers whose country equals ``market`` byte for byte."""
    return store.shopper.where(F.col("country") == F.lit(market)).select("customer_id")


def invoice_lines(store: Store, customers: DataFrame | None = None) -> DataFrame:
    """Lines with their invoice's customer and date, as given (repeats multiply).

    ``customers`` (one column, ``customer_id``) restricts the lines to those
    shoppers; the inner join also drops invoices with a NULL or unknown
    customer, and lines whose invoice is missing.
    """
    inv = store.invoice.select("invoice_id", "customer_id", "invoice_date")
    if customers is not None:
        inv = inv.join(customers, "customer_id")
    return (store.invoice_line
            .select("invoice_id", "track_id", "unit_price", "quantity")
            .join(dealt(inv, "invoice_id", like=store.invoice_line), "invoice_id")
            .withColumn("revenue", line_revenue()))


def shopper_lines(store: Store, *shopper_cols: str) -> DataFrame:
    """Lines of invoices whose customer is in ``shopper``, with shopper columns."""
    shoppers = store.shopper.select("customer_id", *shopper_cols)
    return invoice_lines(store, shoppers)


def catalogue_tracks(store: Store, *, genre: bool = False, album: bool = False,
                     artist: bool = False) -> DataFrame:
    """Tracks that have the requested dimensions, with the dimension names.

    Columns: track_id, track_name, plus genre_id/genre_name, album_id/
    album_title/artist_id, artist_name as requested.  ``artist`` implies
    ``album``.  Tracks whose requested reference is NULL or dangling drop out.
    """
    tracks = store.track.select("track_id", F.col("name").alias("track_name"),
                                "album_id", "genre_id")
    cols = ["track_id", "track_name"]
    if genre:
        g = store.genre.select("genre_id", F.col("name").alias("genre_name"))
        tracks = tracks.join(g, "genre_id")
        cols += ["genre_id", "genre_name"]
    if album or artist:
        a = store.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
        tracks = tracks.join(a, "album_id")
        cols += ["album_id", "album_title", "artist_id"]
    if artist:
        ar = store.artist.select("artist_id", F.col("name").alias("artist_name"))
        tracks = tracks.join(ar, "artist_id")
        cols += ["artist_name"]
    return dealt(tracks.select(*cols), "track_id", like=store.invoice_line)
