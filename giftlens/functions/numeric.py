"""Exact rounding of ratios.

Report percentages round at a fixed number of decimals, some half up (SQL
``ROUND``) and some half to even (the dashboard). Doing this on doubles moves
exact ties, so the ratios are rounded in decimal or integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType


def decimal_percent(numerator: Column, denominator: Column, digits: int, half_even: bool) -> Column:
    """round(100 * numerator / denominator, digits) as DOUBLE; NULL when the
    denominator is NULL or zero. Both inputs are money decimals; the quotient
    keeps 15 or more decimals before the final rounding."""
    num = numerator.cast(DecimalType(24, 2)) * F.lit(100)
    den = denominator.cast(DecimalType(24, 2))
    ratio = F.when(den != F.lit(0), num / den)
    rounded = F.bround(ratio, digits) if half_even else F.round(ratio, digits)
    return rounded.cast(DoubleType())


def _floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for a non-negative LONG numerator and a positive LONG
    denominator, exact at any magnitude."""
    q = F.floor(num.cast(DecimalType(38, 0)) / den.cast(DecimalType(38, 0))).cast(LongType())
    r = num - q * den
    return F.when(r < 0, q - 1).when(r >= den, q + 1).otherwise(q)


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """Nearest LONG to num / den for num >= 0 and den > 0, ties to even;
    NULL when den is zero or NULL."""
    n = num.cast(LongType())
    d = F.when(den.cast(LongType()) > 0, den.cast(LongType()))
    q = _floor_div(n, d)
    twice_r = (n - q * d) * 2
    return (
        F.when(twice_r > d, q + 1)
        .when((twice_r == d) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )


def percent_half_even(part: Column, whole: Column, digits: int) -> Column:
    """100 * part / whole rounded half to even at ``digits`` decimals, as DOUBLE,
    for non-negative counts; NULL when ``whole`` is zero."""
    scale = 10**digits
    q = round_half_even_ratio(part.cast(LongType()) * (100 * scale), whole)
    return (q.cast(DoubleType()) / F.lit(float(scale))) if digits else q.cast(DoubleType())


def sql_round_ratio(num: str, den: str, digits: int, half_even: bool) -> str:
    """DuckDB expression for round(num / den, digits) of two integer (HUGEINT)
    expressions, exact, half up (away from zero) or half to even; NULL when
    ``den`` is NULL or zero. Used by the reference SQL of the operators."""
    a = f"abs(({num})::HUGEINT * {10**digits})"
    b = f"abs(({den})::HUGEINT)"
    if half_even:
        q = (
            f"({a} // {b} + CASE WHEN 2 * ({a} % {b}) > {b} OR (2 * ({a} % {b}) = {b} AND ({a} // {b}) % 2 = 1)"
            f" THEN 1 ELSE 0 END)"
        )
    else:
        q = f"((2 * {a} + {b}) // (2 * {b}))"
    signed = f"(sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * {q})"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE {signed}::DOUBLE / {10**digits} END)"


def sql_money_percent(numerator: str, denominator: str, digits: int, half_even: bool) -> str:
    """DuckDB expression for round(100 * numerator / denominator, digits) of
    two money (two-decimal) expressions, exact."""
    return sql_round_ratio(
        f"round(({numerator}) * 100)::HUGEINT * 100", f"round(({denominator}) * 100)::HUGEINT", digits, half_even
    )
