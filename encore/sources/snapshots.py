"""Writing curated tables as parquet folders, and finding them again.

A folder counts as a finished table only once Spark's ``_SUCCESS`` marker is
in it: the marker is written when the write job commits, so a folder left
behind by a stopped job is never mistaken for a complete one.  Tables live in
versioned folders ``{base}/v=000001``, ``v=000002``, ...; readers take the
newest finished version.  Writes always go to a folder that does not exist
yet, so nothing stored is ever deleted or replaced; an attempt cut off
mid-write is left behind and a fresh attempt folder (``v=000002.1``) is used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed."""
    fs, hpath, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS)))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at the new folder ``path`` and read it back.

    The folder must not exist yet: nothing already stored is ever replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _version_folders(spark: SparkSession, base: str) -> list[tuple[int, int, str, bool]]:
    """(version, attempt, path, complete) for every ``v=NNNNNN[.A]`` folder under ``base``."""
    fs, hpath, jvm = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        number, _, attempt = name[2:].partition(".")
        if number.isdigit() and (attempt == "" or attempt.isdigit()):
            done = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)))
            found.append((int(number), int(attempt or 0), f"{base}/{name}", done))
    return sorted(found)


def version_numbers(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` that have a finished write."""
    return sorted({v for v, _, _, done in _version_folders(spark, base) if done})


def version_path(spark: SparkSession, base: str, number: int) -> str | None:
    """The finished folder of version ``number`` under ``base``, or None."""
    done = [p for v, _, p, ok in _version_folders(spark, base) if v == number and ok]
    return done[-1] if done else None


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest finished version under ``base``, or None."""
    numbers = version_numbers(spark, base)
    return version_path(spark, base, numbers[-1]) if numbers else None


def new_version_path(spark: SparkSession, base: str, number: int | None = None) -> str:
    """A folder under ``base`` that does not exist yet, for version ``number``.

    Without ``number`` the version after every existing folder is used.  A
    version whose earlier attempt was cut off gets a fresh attempt folder
    beside it; the unfinished folder is left as it is and never read.
    """
    folders = _version_folders(spark, base)
    if number is None:
        number = max((v for v, _, _, _ in folders), default=0) + 1
    attempts = [a for v, a, _, _ in folders if v == number]
    suffix = "" if not attempts else f".{max(attempts) + 1}"
    return f"{base}/v={number:06d}{suffix}"


def write_version(df: DataFrame, base: str, number: int | None = None) -> DataFrame:
    """Store ``df`` as a new version under ``base`` and return it read back.

    The new version never overwrites the one it may have been computed from.
    """
    return write_table(df, new_version_path(df.sparkSession, base, number))


def input_tag(root: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def _data_files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Name, size and time of change of each data file of a table."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return set()
    found, entries = set(), fs.listFiles(hpath, True)
    while entries.hasNext():
        status = entries.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.add((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found


def run_folder(spark: SparkSession, base: str, inputs: list[str], grows: bool = False) -> str:
    """The folder below ``base`` in which a job on these ``inputs`` goes on after a stop.

    The same files lead to the same folder, in any session.  Changed files
    start a new one; with ``grows``, files that are only added don't.
    """
    now = set().union(*(_data_files(spark, path) for path in inputs))
    stored, run = latest_version(spark, f"{base}/inputs"), 1
    if stored:
        rows = spark.read.parquet(stored).collect()
        known = {(r.file, r.size, r.changed) for r in rows if r.file}
        run = rows[0].run
        if now == known:
            return f"{base}/run-{run}"
        if not (grows and known <= now):
            run += 1
    rows = [(run, *file) for file in sorted(now)] or [(run, None, None, None)]
    write_version(spark.createDataFrame(rows, "run int, file string, size long, changed long"), f"{base}/inputs")
    return f"{base}/run-{run}"
