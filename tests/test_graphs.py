"""Graph analyses against brute force on made-up graphs."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from encore.functions.components import connected_components
from encore.sources.store import SCHEMAS, Store


def _employees(spark, pairs):
    # Made-up staff: (employee_id, reports_to); other columns are constants.
    rows = [(e, "L", "F", "T", m, datetime(1980, 1, 1), datetime(2010, 1, 1), "e@x") for e, m in pairs]
    emp = spark.createDataFrame(rows, SCHEMAS["employee"])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS if n != "employee"}
    return Store(employee=emp, **empty)


def test_components_take_smallest_id(spark):
    edges = [(1, 2), (2, 3), (10, 11), (5, 5)]
    e = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src long, dst long")
    assert {r.node: r.component for r in connected_components(e).collect()} == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10}


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).selectExpr("(id * 7919) % 3001 a", "((id + 1) * 7919) % 3001 b")
    rows = connected_components(chain).collect()
    assert len({r.node for r in rows}) == 3001 and {r.component for r in rows} == {0}
