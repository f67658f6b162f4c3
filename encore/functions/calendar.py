"""Calendar arithmetic on event time.

"Now" is always the newest invoice in the data, never the wall clock, so the
same input gives the same answer whenever it is run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def months_before(ts: str | Column, months: int) -> Column:
    """``ts`` minus whole calendar months, time of day kept.

    A day past the end of the target month becomes its last day
    (31 May minus 3 months is 28 or 29 February).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.make_ym_interval(F.lit(0), F.lit(months))


def years_before(ts: str | Column, years: int) -> Column:
    """``ts`` minus whole calendar years, time of day kept, day clamped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.make_ym_interval(F.lit(years), F.lit(0))


def month_start(ts: str | Column) -> Column:
    """The first day of the calendar month of ``ts``, as a DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def newest_invoice_date(invoice: DataFrame) -> Column:
    """Latest ``invoice_date`` over all invoice rows, as a scalar subquery.

    Catalyst runs the aggregate once and inlines the value, so no join and no
    driver round trip is needed.
    """
    return invoice.select(F.max("invoice_date")).scalar()


def churn_cutoff(invoice: DataFrame, months: int = 3) -> Column:
    """The newest invoice date minus ``months`` calendar months."""
    return months_before(newest_invoice_date(invoice), months)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds from 1970 to a time without zone, the same in every session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    clock = F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c).cast("double")
    return F.unix_date(F.to_date(c)) * F.lit(86_400.0) + clock
