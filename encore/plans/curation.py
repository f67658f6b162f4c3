"""Loading raw exports into curated tables.

* :func:`store_cleaned` writes a cleaned copy of one table as a new snapshot.
* :func:`merge_invoice_versions` upserts raw invoice rows into a curated table
  that holds the latest version of each invoice.
* :func:`load_invoice_lines` appends only unseen line ids to a curated table.
* :func:`load_raw_store` curates all eight tables at once: exact repeats and
  superseded invoice versions dropped, broken references quarantined.

Every step is safe to re-run: outputs are keyed by content, not by how many
times the step ran.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import dealt
from encore.sources.ranges import merge_ranges, read_ranges
from encore.sources.snapshots import latest_version, version_numbers, version_path, write_version
from encore.sources.store import SCHEMAS, TABLES, Store, read_table


def store_cleaned(df: DataFrame, base: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``base`` and return it read back."""
    return write_version(df, base)


def latest_invoice_versions(invoice: DataFrame) -> DataFrame:
    """One row per invoice id: the row with the greatest ``updated_at``.

    Rows equal in (invoice_id, updated_at) are identical, so the choice is
    unique.  ``max_by`` is a hash aggregate with a map-side partial step, so
    repeated ids are collapsed before the shuffle.
    """
    cols = invoice.columns
    return (invoice.groupBy("invoice_id")
            .agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("row"))
            .select(*[F.col(f"row.{c}").alias(c) for c in cols]))


def merge_invoice_versions(raw: DataFrame, base: str) -> DataFrame:
    """Upsert ``raw`` invoice rows into the curated table at ``base``.

    The newest ``updated_at`` per invoice id wins whichever arrives first, so
    merging the same rows again, or any subset of them, changes nothing.  Only
    the id ranges that ``raw`` touches are rewritten.  Returns the whole table.
    """
    merge_ranges(raw.select(*SCHEMAS["invoice"].fieldNames()), base, "invoice_id", latest_invoice_versions)
    return read_ranges(raw.sparkSession, base, SCHEMAS["invoice"])


def load_invoice_lines(batch: DataFrame, base: str) -> DataFrame:
    """Append the lines of ``batch`` whose id is not yet in the table at ``base``.

    Copies inside the batch collapse first; ids already stored are skipped
    with an anti-join, so re-loading a batch adds nothing.  Each load has its own
    version folder, and only finished loads are read, so one that was cut off
    leaves nothing behind in the table.  Returns the table.
    """
    spark = batch.sparkSession
    fresh = batch.select(*SCHEMAS["invoice_line"].fieldNames()).dropDuplicates(["invoice_line_id"])
    lines = spark.read.schema(SCHEMAS["invoice_line"])
    loads = [version_path(spark, base, v) for v in version_numbers(spark, base)]
    if loads:
        fresh = fresh.join(lines.parquet(*loads).select("invoice_line_id"), "invoice_line_id", "left_anti")
    write_version(fresh, base)
    return lines.parquet(*(version_path(spark, base, v) for v in version_numbers(spark, base)))


# Reference checks of the raw load, in the order they are applied:
# (child table, child column, parent table, parent key).
LOAD_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("invoice", "customer_id", "shopper", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
)

# Tables are curated parents first, so children are checked against what was written.
LOAD_ORDER: tuple[str, ...] = ("genre", "artist", "employee", "shopper", "album", "track", "invoice", "invoice_line")


def _checked(name: str, raw: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """The de-duplicated rows of one table with ``reason``: the first check that a row fails, or NULL."""
    # Copies of a row name the same invoice, so one shuffle serves this step and the next.
    rows = (dealt(raw, "invoice_id") if "invoice_id" in raw.columns else raw).distinct()
    if name == "invoice":
        rows = latest_invoice_versions(rows)
    reason = F.lit(None).cast("string")
    for i, (_, column, parent, key) in enumerate(c for c in LOAD_CHECKS if c[0] == name):
        parents = written[parent].select(F.col(key).alias(f"__ref{i}")).where(F.col(key).isNotNull()).distinct()
        rows = rows.join(parents, F.col(column) == F.col(f"__ref{i}"), "left")
        broken = F.col(column).isNotNull() & F.col(f"__ref{i}").isNull()
        reason = F.coalesce(reason, F.when(broken, F.lit(f"{column} not in {parent}")))
    return rows.select(*SCHEMAS[name].fieldNames(), reason.alias("reason"))


def load_raw_store(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Curate the eight raw tables under ``root`` into ``out_dir``.

    Writes versioned folders under ``{out_dir}/checked/{name}`` (all distinct
    rows with ``reason``), ``{out_dir}/quarantine/{name}`` (the rejected rows
    with ``reason`` and ``table_name``) and then ``{out_dir}/tables/{name}``.  A table with a finished folder is reused,
    so a stopped run resumes where it left off.  Returns one row of counts
    per table.
    """
    written: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        table_base, quarantine_base = f"{out_dir}/tables/{name}", f"{out_dir}/quarantine/{name}"
        if latest_version(spark, table_base) is None:
            checked = write_version(_checked(name, read_table(spark, root, name), written), f"{out_dir}/checked/{name}")
            rejected = checked.where(F.col("reason").isNotNull())
            write_version(rejected.withColumn("table_name", F.lit(name)), quarantine_base)
            write_version(checked.where(F.col("reason").isNull()).drop("reason"), table_base)
        written[name] = spark.read.schema(SCHEMAS[name]).parquet(latest_version(spark, table_base))
    rows = []
    for name in TABLES:
        read = read_table(spark, root, name).select(F.count(F.lit(1))).scalar()
        wrote = written[name].select(F.count(F.lit(1))).scalar()
        held = (spark.read.parquet(latest_version(spark, f"{out_dir}/quarantine/{name}"))
                .select(F.count(F.lit(1))).scalar())
        rows.append(spark.range(1).select(
            F.lit(name).alias("table_name"), read.alias("rows_read"),
            (read - wrote - held).alias("rows_dropped"), held.alias("rows_quarantined"), wrote.alias("rows_written")))
    return reduce(DataFrame.unionByName, rows)


def curated_store(spark: SparkSession, out_dir: str) -> Store:
    """The curated tables written by :func:`load_raw_store`, as a store."""
    return Store(**{n: spark.read.schema(SCHEMAS[n]).parquet(latest_version(spark, f"{out_dir}/tables/{n}"))
                    for n in TABLES})


LATEST_INVOICES_SQL = """
SELECT DISTINCT * FROM invoice
QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) = 1
"""

INVOICE_VERSION_MERGE_SQL = LATEST_INVOICES_SQL

INVOICE_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM invoice_line"


def _load_counts_sql() -> str:
    steps = """
WITH genre_k AS (SELECT DISTINCT * FROM genre),
artist_k AS (SELECT DISTINCT * FROM artist),
employee_k AS (SELECT DISTINCT * FROM employee),
shopper_k AS (SELECT DISTINCT * FROM shopper),
album_d AS (SELECT DISTINCT * FROM album),
album_k AS (SELECT * FROM album_d WHERE artist_id IS NULL OR artist_id IN (SELECT artist_id FROM artist_k)),
track_d AS (SELECT DISTINCT * FROM track),
track_a AS (SELECT * FROM track_d WHERE album_id IS NULL OR album_id IN (SELECT album_id FROM album_k)),
track_k AS (SELECT * FROM track_a WHERE genre_id IS NULL OR genre_id IN (SELECT genre_id FROM genre_k)),
invoice_d AS (SELECT DISTINCT * FROM invoice
              QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) = 1),
invoice_k AS (SELECT * FROM invoice_d WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shopper_k)),
invoice_line_d AS (SELECT DISTINCT * FROM invoice_line),
invoice_line_i AS (SELECT * FROM invoice_line_d WHERE invoice_id IN (SELECT invoice_id FROM invoice_k)),
invoice_line_k AS (SELECT * FROM invoice_line_i WHERE track_id IS NULL OR track_id IN (SELECT track_id FROM track_k))
"""
    deduped = {"genre": "genre_k", "artist": "artist_k", "employee": "employee_k", "shopper": "shopper_k",
               "album": "album_d", "track": "track_d", "invoice": "invoice_d", "invoice_line": "invoice_line_d"}
    rows = [f"""SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read,
       (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM {d}) AS rows_dropped,
       (SELECT COUNT(*) FROM {d}) - (SELECT COUNT(*) FROM {t}_k) AS rows_quarantined,
       (SELECT COUNT(*) FROM {t}_k) AS rows_written""" for t, d in deduped.items()]
    return steps + "\nUNION ALL\n".join(rows)


RAW_STORE_LOAD_SQL = _load_counts_sql()
