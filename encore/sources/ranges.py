"""Tables kept in ranges of their id, so that a merge rewrites only the ranges it touches.

The rows of one range lie in one folder.  A short versioned list names the
current folder of every range.  A merge writes the touched ranges to new
folders and then a new version of the list, so readers see all of a merge or
nothing of it, and a merge that was cut off can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import settled
from encore.sources.snapshots import new_version_path, version_numbers, version_path, write_version

#: Ids per range.  Ids are unique in the table, so this bounds a range's rows.
RANGE_SIZE = 2_000_000


def current_folders(spark: SparkSession, base: str, before: int | None = None) -> dict[int, str]:
    """The folder of each range, below ``base``; with ``before``, as listed before that version."""
    numbers = [v for v in version_numbers(spark, f"{base}/current") if before is None or v < before]
    if not numbers:
        return {}
    return {r.id_range: r.folder for r in spark.read.parquet(version_path(spark, f"{base}/current", numbers[-1])).collect()}


def _read(spark: SparkSession, base: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{base}/{folder}" for folder in folders))


def read_ranges(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The whole table at ``base``."""
    return _read(spark, base, list(current_folders(spark, base).values()), schema)


def merge_ranges(changes: DataFrame, base: str, id_col: str, newest: Callable[[DataFrame], DataFrame],
                 number: int | None = None, size: int = RANGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Merge ``changes`` into the table at ``base``; returns the touched ranges' rows before and after.

    ``newest`` reduces rows to the one to keep per id.  With ``number`` the
    merge makes that version, and starts from the one before it also when it
    is repeated.  Rows without an id share a range.
    """
    spark = changes.sparkSession
    id_range = F.coalesce(F.floor(F.col(id_col) / size), F.lit(-1)).cast("long")
    changes = settled(newest(changes))
    folders = current_folders(spark, base, number)
    # One row per range reaches the driver, as in the list itself.
    touched = [r.id_range for r in changes.select(id_range.alias("id_range")).distinct().collect()]
    before = _read(spark, base, [folders[r] for r in touched if r in folders], changes.schema)
    path = new_version_path(spark, f"{base}/data")
    (newest(changes.unionByName(before)).withColumn("id_range", id_range)
     .repartition("id_range").write.partitionBy("id_range").parquet(path))
    written = {r: f"data/{path.rsplit('/', 1)[1]}/id_range={r}" for r in touched}
    listed = spark.createDataFrame(sorted((folders | written).items()), "id_range long, folder string")
    write_version(listed.coalesce(1), f"{base}/current", number)
    return before, _read(spark, base, list(written.values()), changes.schema)
