"""Data-quality reports over the raw shop tables: gaps, repeats, broken references.

Each table is scanned once per report: all of a table's column checks are
folded into a single aggregate and unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.money import SUM_TYPE, percent
from encore.session import dealt
from encore.sources.store import KEYS, SCHEMAS, TABLES, Store

# (child table, child column, parent table, parent column) for every reference.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("invoice", "customer_id", "shopper", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("employee", "reports_to", "employee", "employee_id"),
)


def _column_profile(name: str, df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            blank = F.col(f.name).rlike(r"(?U)^\s*$")
            aggs.append(F.count(F.when(blank, 1)).alias(f"b_{f.name}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_count"),
                 (F.col(f"b_{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint"))
                 .alias("blank_count"))
        for f in df.schema.fields]))
    return (wide.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"), rows.alias("c"))
            .select("table_name", "c.column_name", "row_count", "c.null_count", "c.blank_count",
                    percent("c.null_count", "row_count").alias("null_percent")))


def missing_value_profile(store: Store) -> DataFrame:
    """NULL and blank counts for every column of every table, rows counted as given."""
    return reduce(DataFrame.unionByName, [_column_profile(n, store.table(n)) for n in TABLES])


def _duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    key = KEYS[name]
    per_key = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    shape = per_key.agg(F.sum("versions").alias("distinct_rows"),
                        F.count(F.col(key)).alias("distinct_keys"),
                        F.count(F.when(F.col("versions") >= 2, 1)).alias("conflicting_keys"))
    row_count = df.select(F.count(F.lit(1))).scalar()
    return (shape.withColumn("row_count", row_count)
            .select(F.lit(name).alias("table_name"), "row_count",
                    F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                    (F.col("row_count") - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("repeated_rows"),
                    F.col("distinct_keys").cast("bigint"), F.col("conflicting_keys").cast("bigint")))


def duplicate_row_profile(store: Store) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows, distinct keys and keys with conflicting rows."""
    return reduce(DataFrame.unionByName, [_duplicate_profile(n, store.table(n)) for n in TABLES])


def _reference_check(store: Store, child: str, column: str, parent: str, parent_col: str) -> DataFrame:
    values = store.table(child).groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("rows"))
    keys = store.table(parent).select(F.col(parent_col).alias("ref")).distinct().withColumn("found", F.lit(True))
    checked = values.join(keys, "ref", "left")
    dangling = F.col("ref").isNotNull() & F.col("found").isNull()
    return checked.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("rows"))), F.lit(0)).cast("bigint").alias("dangling_refs"),
        F.count(F.when(dangling, 1)).cast("bigint").alias("dangling_values"),
    ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
             F.lit(parent).alias("parent_table"), "rows_checked", "null_refs", "dangling_refs", "dangling_values")


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
    + (f"COUNT(*) FILTER (WHERE regexp_full_match({f.name}, '\\s*')) AS blank_count, "
       if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT) AS blank_count, ")
    + f"CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE {f.name} IS NULL) / COUNT(*), 2) AS DECIMAL(38,2)) AS null_percent "
    f"FROM {t}"
    for t in TABLES for f in SCHEMAS[t].fields)

DUPLICATE_ROW_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, COUNT(*) AS distinct_rows,
       (SELECT COUNT(*) FROM {t}) - COUNT(*) AS repeated_rows, COUNT(DISTINCT {KEYS[t]}) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {KEYS[t]} FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1 HAVING COUNT(*) >= 2))
         AS conflicting_keys
FROM (SELECT DISTINCT * FROM {t})""" for t in TABLES)


def reference_integrity_report(store: Store) -> DataFrame:
    """NULL and dangling foreign keys for each reference between the shop tables.

    Child values are counted per distinct value before meeting the parent keys,
    so a hot reference value costs one row in the join.
    """
    return reduce(DataFrame.unionByName, [_reference_check(store, *ref) for ref in REFERENCES])


REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE x.{cc} IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS dangling_refs,
       COUNT(DISTINCT x.{cc}) FILTER (WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS dangling_values
FROM {c} x""" for c, cc, p, pc in REFERENCES)


def invoice_total_reconciliation(store: Store) -> DataFrame:
    """Invoice versions whose header total differs from the sum of their distinct lines."""
    lines = (dealt(store.invoice_line, "invoice_id").dropDuplicates(["invoice_id", "invoice_line_id"])
             .groupBy("invoice_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum(F.col("unit_price") * F.col("quantity")).alias("line_total")))
    versions = store.invoice.select("invoice_id", "updated_at", "total").dropDuplicates(["invoice_id", "updated_at"])
    joined = versions.join(lines, "invoice_id", "left").select(
        "invoice_id", "updated_at", "total",
        F.coalesce("line_total", F.lit(0)).cast(SUM_TYPE).alias("line_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    diff = (F.col("total") - F.col("line_total")).cast(SUM_TYPE)
    return (joined.withColumn("difference", diff).where(F.col("difference") != 0)
            .select("invoice_id", "updated_at", "total", "line_total", "difference", "line_count"))


INVOICE_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT invoice_id, COUNT(*) AS line_count, SUM(unit_price * quantity) AS line_total
           FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY invoice_id),
v AS (SELECT DISTINCT invoice_id, updated_at, total FROM invoice)
SELECT v.invoice_id, v.updated_at, v.total, CAST(COALESCE(l.line_total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(v.total - COALESCE(l.line_total, 0) AS DECIMAL(38,2)) AS difference,
       CAST(COALESCE(l.line_count, 0) AS BIGINT) AS line_count
FROM v LEFT JOIN l USING (invoice_id) WHERE v.total - COALESCE(l.line_total, 0) <> 0
"""


def basket_size_distribution(store: Store) -> DataFrame:
    """How many invoices have each number of distinct lines, including none."""
    counts = (dealt(store.invoice_line.select("invoice_id", "invoice_line_id"), "invoice_id").distinct()
              .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("line_count")))
    invoices = store.invoice.select("invoice_id").distinct()
    return (invoices.join(counts, "invoice_id", "left")
            .groupBy(F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
            .agg(F.count(F.lit(1)).alias("invoices")))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH c AS (SELECT invoice_id, COUNT(DISTINCT invoice_line_id) AS n FROM invoice_line GROUP BY invoice_id),
i AS (SELECT DISTINCT invoice_id FROM invoice)
SELECT CAST(COALESCE(c.n, 0) AS BIGINT) AS line_count, COUNT(*) AS invoices
FROM i LEFT JOIN c USING (invoice_id) GROUP BY 1
"""
