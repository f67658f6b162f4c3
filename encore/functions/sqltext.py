"""Helpers that write DuckDB SQL for the check queries kept beside each analysis.

DuckDB divides decimals as doubles, so the check SQL rounds ratios in
integer hundredths: ``round_half_up(A / B)`` is ``(2A + B) // 2B`` for
non-negative integers.  The helpers here spell that out once.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, places: int = 2, times: int = 1) -> str:
    """SQL for ``times x num / den`` rounded half away from zero to ``places``."""
    a = f"(CAST(ROUND(({num}) * 100) AS HUGEINT) * {times})"
    b = f"CAST(ROUND(({den}) * 100) AS HUGEINT)"
    scale = 10 ** places
    return (f"(CASE WHEN {b} = 0 THEN NULL ELSE "
            f"CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))) "
            f"AS DECIMAL(38,{places})) / {scale} END)")


def percent_sql(num: str, den: str, places: int = 2) -> str:
    return ratio_sql(num, den, places, times=100)
