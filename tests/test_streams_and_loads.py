"""Streams over a feed split into several files, restarts, and re-runnable loads."""

import glob
import os
import subprocess
import sys
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.plans import curation
from encore.sources.ranges import current_folders, merge_ranges, read_ranges
from encore.sources.snapshots import run_folder
from encore.sources.store import  read_table

from .sqlcheck import multiset

TABLES = ("genre", "artist", "album", "track", "shopper", "invoice", "invoice_line", "employee")


@pytest.fixture(scope="module")
def feed_root(data_dir, tmp_path_factory):
    """A copy of the smallest tables with invoice and line feeds split into files in load order."""
    root = str(tmp_path_factory.mktemp("feed"))
    src = f"{data_dir}/sf0.001"
    for t in TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        if t in ("invoice", "invoice_line"):
            os.makedirs(f"{root}/{t}.parquet")
            step = -(-table.num_rows // 4)
            for i in range(4):
                path = f"{root}/{t}.parquet/part-{i}.parquet"
                pq.write_table(table.slice(i * step, step), path)
                os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        else:
            pq.write_table(table, f"{root}/{t}.parquet")
    return root


def _latest(spark, root):
    return curation.latest_invoice_versions(read_table(spark, root, "invoice"))


def test_invoice_merge_is_idempotent_for_repeats_and_subsets(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/sf0.001", "invoice")
    first = multiset(curation.merge_invoice_versions(raw, scratch).collect())
    again = multiset(curation.merge_invoice_versions(raw, scratch).collect())
    subset = multiset(curation.merge_invoice_versions(raw.sample(fraction=0.3, seed=1), scratch).collect())
    assert first == again == subset


def test_merge_leaves_untouched_ranges_alone(spark, scratch):
    def newest(rows):
        return rows.groupBy("id").agg(F.max("version").alias("version"))

    def merge(rows, number):
        return merge_ranges(spark.createDataFrame(rows, "id long, version int"), scratch, "id", newest, number, size=10)

    merge([(1, 1), (2, 1), (15, 1), (None, 1)], 1)
    first = current_folders(spark, scratch)
    for _ in range(2):  # the second time repeats a merge that was cut off
        before, after = merge([(2, 2), (3, 1), (25, 1)], 2)
        assert sorted(before.collect()) == [(1, 1), (2, 1)]
        assert sorted(after.collect()) == [(1, 1), (2, 2), (3, 1), (25, 1)]
    second = current_folders(spark, scratch)
    assert sorted(first) == [-1, 0, 1] and sorted(second) == [-1, 0, 1, 2]
    assert [r for r in first if second[r] != first[r]] == [0]
    assert read_ranges(spark, scratch, after.schema).count() == 6


def test_line_load_adds_nothing_the_second_time(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/sf0.001", "invoice_line")
    n1 = curation.load_invoice_lines(raw, f"{scratch}/lines").count()
    n2 = curation.load_invoice_lines(raw, f"{scratch}/lines").count()
    assert n1 == n2 == raw.select("invoice_line_id").distinct().count()


def test_raw_load_accounts_for_every_row_and_reruns_the_same(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = {r.table_name: tuple(r)[1:] for r in curation.load_raw_store(spark, root, scratch).collect()}
    for read, dropped, held, written in first.values():
        assert read == dropped + held + written
    again = {r.table_name: tuple(r)[1:] for r in curation.load_raw_store(spark, root, scratch).collect()}
    assert first == again
    store = curation.curated_store(spark, scratch)
    assert store.invoice.groupBy("invoice_id").count().where("count > 1").count() == 0
    lines = store.invoice_line.join(store.invoice, "invoice_id", "left_anti")
    assert lines.count() == 0


def test_recommended_session_settings_start_a_session():
    from encore.session import RECOMMENDED_CONF

    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"


def _invoice(number, date, loaded, total=1):
    # Made-up invoices: only ids, dates and totals matter here.
    return (number, 1, date, "a", "c", None, "USA", None, Decimal(total), loaded)


def test_line_load_ignores_what_a_stopped_load_left(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/sf0.001", "invoice_line")
    raw.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/lines/v=000001")
    assert not os.path.exists(f"{scratch}/lines/v=000001/_SUCCESS")
    assert curation.load_invoice_lines(raw, f"{scratch}/lines").count() == raw.select("invoice_line_id").distinct().count()


def test_run_folder_follows_its_input(spark, scratch):
    table, base = f"{scratch}/t.parquet", f"{scratch}/job"
    spark.range(3).coalesce(1).write.parquet(table)
    first = run_folder(spark, base, [table], grows=True)
    assert run_folder(spark, base, [table], grows=True) == first
    spark.range(2).coalesce(1).write.mode("append").parquet(table)
    assert run_folder(spark, base, [table], grows=True) == first
    os.utime(glob.glob(f"{table}/part-*")[0], (5, 5))
    changed = run_folder(spark, base, [table], grows=True)
    assert changed != first and run_folder(spark, base, [table]) == changed


RESTARTED = """
import sys
from encore import jobs
from encore.session import build_session
spark = build_session("local[2]", conf={"spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "4"})
print("COUNT", *(getattr(jobs, name)(spark, sys.argv[2]).count() for name in sys.argv[3:]))
"""


def test_second_process_goes_on_where_the_first_stopped(data_dir, scratch):
    names = ["stream_daily_revenue", "invoice_line_stream_dedup", "invoice_line_dedup", "invoice_version_merge"]
    runs = [subprocess.run([sys.executable, "-c", RESTARTED, scratch, f"{data_dir}/sf0.001", *names], capture_output=True, text=True,
                           env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout for _ in range(2)]
    counts = [out.partition("COUNT")[2].split() for out in runs]
    assert len(counts[0]) == len(names) and counts[0] == counts[1]
    assert len(glob.glob(f"{scratch}/encore/*/stream-daily-revenue/run-*")) == 1
    assert len(glob.glob(f"{scratch}/encore/*/stream-daily-revenue/run-1/checkpoint/commits/[0-9]*")) == 1


def test_raw_load_keeps_its_checked_rows_as_a_table(spark, data_dir, scratch):
    from encore.plans.curation import load_raw_store
    from encore.sources.snapshots import latest_version

    counts = {r.table_name: r for r in load_raw_store(spark, f"{data_dir}/sf0.001", scratch).collect()}
    checked = spark.read.parquet(latest_version(spark, f"{scratch}/checked/invoice_line"))
    assert checked.count() == counts["invoice_line"].rows_written + counts["invoice_line"].rows_quarantined
    assert checked.where("reason IS NOT NULL").count() == counts["invoice_line"].rows_quarantined
