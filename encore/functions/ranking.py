"""Ranking helpers with explicit, deterministic tie rules.

``rank`` keeps ties; ``row_number`` needs a complete ordering, so callers
always pass tie-breakers.  Filtering a rank directly lets Spark insert a
``WindowGroupLimit`` on both sides of the shuffle, so only the leading rows of
each group travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under a total order (``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(n)


def rank_in_group(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """``1 + rows of the group ordered strictly before``: ties share, gaps follow."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(*order))


def position_in_group(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """``1, 2, 3, ...`` within each group under a total order."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def keep_top_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                       n: int, name: str = "position", with_ties: bool = False) -> DataFrame:
    """Keep ``n`` rows per group, numbered in ``name``; ``with_ties`` uses ``rank``."""
    fn = rank_in_group if with_ties else position_in_group
    return df.withColumn(name, fn(partition, order)).where(F.col(name) <= n)
