from decimal import Decimal

from pyspark.sql import functions as F

from encore.functions.money import exact_ratio, percent


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_half_up_at_two_places(spark):
    assert _one(spark, exact_ratio(F.lit(Decimal("6.01")), F.lit(2))) == Decimal("3.01")
    assert _one(spark, exact_ratio(F.lit(Decimal("-6.01")), F.lit(2))) == Decimal("-3.01")


def test_percent_is_exact_where_doubles_are_not(spark):
    # 23 / 160 * 100 = 14.375 exactly; floating point gives 14.37.
    assert _one(spark, percent(F.lit(23), F.lit(160))) == Decimal("14.38")


def test_zero_or_null_divisor_gives_null(spark):
    assert _one(spark, exact_ratio(F.lit(5), F.lit(0))) is None
    assert _one(spark, exact_ratio(F.lit(5), F.lit(None).cast("int"))) is None
    assert _one(spark, exact_ratio(F.lit(None).cast("int"), F.lit(3))) is None


def test_six_places_and_large_values(spark):
    assert _one(spark, exact_ratio(F.lit(Decimal("10.00")), F.lit(3), 6)) == Decimal("3.333333")
    big = F.lit(Decimal("123456789012345678.99")).cast("decimal(38,2)")
    assert _one(spark, exact_ratio(big, F.lit(7), 2)) == Decimal("17636684144620811.28")
