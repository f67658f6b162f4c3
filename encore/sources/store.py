"""The shop's eight tables, their declared schemas, and how to load them.

A :class:`Store` is a bundle of lazy DataFrames.  Every analysis takes a
``Store`` so the same code runs on raw exports, on curated snapshots, or on
small hand-built tables in tests.  Nothing here collects or caches data.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "genre": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "artist": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "album": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]),
    "track": T.StructType([
        T.StructField("track_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("composer", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "shopper": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "invoice": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("billing_address", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("billing_state", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_postal_code", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "invoice_line": T.StructType([
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "employee": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("reports_to", T.LongType()),
        T.StructField("birth_date", T.TimestampNTZType()),
        T.StructField("hire_date", T.TimestampNTZType()),
        T.StructField("email", T.StringType()),
    ]),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Each table's key column: the first column of its schema.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


@dataclass(frozen=True)
class Store:
    """The shop's tables as DataFrames.  ``shopper`` is the customer table."""

    genre: DataFrame
    artist: DataFrame
    album: DataFrame
    track: DataFrame
    shopper: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    employee: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Store":
        """A copy of this store with some tables swapped out."""
        return replace(self, **tables)

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view for SQL users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_store(spark: SparkSession, root: str) -> Store:
    """Load all eight tables lazily from a folder of parquet datasets."""
    return Store(**{name: read_table(spark, root, name) for name in TABLES})


def store_from_rows(spark: SparkSession, rows: dict[str, list[tuple]]) -> Store:
    """Build a store from literal rows; tables not given are empty."""
    return Store(**{
        name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLES
    })
