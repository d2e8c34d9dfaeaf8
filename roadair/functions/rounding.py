"""Exact means, rounded half away from zero.

A DOUBLE average depends on summation order, so a mean that lies on a rounding
tie (one-decimal speeds often do) can round either way from one partitioning
to the next. Here integer measures are summed as BIGINT and rounded with
integer arithmetic, and decimal measures are summed as DECIMAL, which is exact
and order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speeds are taken as the shortest decimal that reads back as their double. Eighteen places hold all of its digits from 0.01 on.
SPEED_DECIMAL = "decimal(34,18)"


def ratio_round_sql(num: str, den: str, digits: int) -> str:
    """SQL for num/den rounded half away from zero to `digits` places, as DOUBLE; NULL when den is 0.

    `num` and `den` are integral SQL expressions (for example SUM and COUNT).
    """
    scale = 10 ** digits
    scaled = f"({num}) * {scale}" if digits else f"({num})"
    return (f"CASE WHEN ({den}) > 0 THEN CAST(signum({num}) * ((2 * abs({scaled}) + ({den})) div (2 * ({den})))"
            f" AS DOUBLE) / {scale} END")


def round_ratio(num: str, den: str, digits: int) -> Column:
    """Column form of :func:`ratio_round_sql`; `num` and `den` are SQL expressions or column names."""
    return F.expr(ratio_round_sql(num, den, digits))


def mean_sql(name: str, digits: int) -> str:
    """Aggregate SQL: mean of a DOUBLE column rounded half away from zero, as DOUBLE; NULL if none.

    The mean is exact while every value and the sum fit the decimal; otherwise
    it is taken over doubles, so that no value is left out.
    """
    value = f"CASE WHEN NOT isnan({name}) THEN {name} END"
    exact = f"TRY_CAST({name} AS {SPEED_DECIMAL})"
    return (f"COALESCE(CASE WHEN COUNT({exact}) = COUNT({value}) THEN CAST(ROUND(TRY_AVG({exact}), {digits}) AS DOUBLE) END, "
            f"ROUND(AVG({value}), {digits}))")


def speed_decimal(c: Column | str) -> Column:
    """A DOUBLE speed as an exact decimal (NULL for NaN or out of range)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(SPEED_DECIMAL)


def decimal_mean(name: str, digits: int) -> Column:
    """Column form of :func:`mean_sql`."""
    return F.expr(mean_sql(name, digits))
