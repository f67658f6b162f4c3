"""Fingerprint texts with the smallest hashes of their word runs.

A fingerprint is the sorted list of the ``SIZE`` smallest distinct hashes of a
text's runs of five words.  The fingerprint of several parts together follows
from the parts' fingerprints alone, and two fingerprints tell how alike their
texts are, how much of one lies in the other, and how many distinct runs a
text has.  Sets of up to ``SIZE`` runs give exact answers.  For larger ones the
error of a share ``p`` is about ``sqrt(p * (1 - p) / SIZE)``.

All functions build Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5

_BLANKS = " \t\n\x0b\f\r"
_LOWEST, _RANGE = -(2.0**63), 2.0**64


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a whole text, as an array of longs.

    Case and the kind and number of blanks don't matter.  A text of fewer
    than ``shingle_words`` words is one run; a null text or one without words
    has an empty fingerprint.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANKS))
    # An array of one element binds the words once for all runs.
    words = F.array(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    runs = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - shingle_words + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, shingle_words))))
    return F.when(trimmed == "", F.expr("cast(array() as array<bigint>)")).otherwise(_smallest(runs[0], size))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return _smallest(F.concat(a, b), size)


def merge_groups(parts: DataFrame, keys: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for all ``parts`` rows of each group, for groups of any size.

    Null keys form a group.  Groups whose fingerprints are all empty are left out.
    """
    hashes = parts.select(*keys, F.explode(column).alias("__hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("__hash"))
    smallest = hashes.withColumn("__place", place).where(F.col("__place") <= size)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("__hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of both texts' distinct runs that they have in common; two empty ones are equal."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_runs(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct runs of the text."""
    largest = (F.element_at(a, -1).cast("double") - _LOWEST) / _RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's runs that the second has too; an empty text is contained in any."""
    common = resemblance(a, b, size) * distinct_runs(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_runs(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint written as a string, for files and keys."""
    return F.array_join(a.cast("array<string>"), ",")
