"""Small helpers shared by operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SUM_MONEY = DecimalType(38, 2)


def as_date(value: str | _dt.date) -> Column:
    """A date literal from ``YYYY-MM-DD`` text or a ``date``."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def clamp_limit(limit: int | None, default: int, cap: int) -> int | None:
    """Listing limits: ``None`` lifts the cap; zero or negative means the default."""
    if limit is None:
        return None
    limit = int(limit)
    if limit <= 0:
        return default
    return min(limit, cap)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 over no rows)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def sum_or_zero(c: Column, dtype=SUM_MONEY) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def margin_pct(profit: Column, revenue: Column, zero_value=None) -> Column:
    """``100 * profit / revenue`` rounded half-up to 2 places.

    ``zero_value`` is returned when revenue is 0 or null (null by default).
    """
    # one rounding: twice the hundredths of a percent in whole cents, halved by integer division
    part, whole = (F.abs(x * 100).cast("decimal(30,0)") for x in (profit, revenue))
    hundredths = F.call_function("div", part * 20_000 + whole, F.nullif(whole * 2, F.lit(0))).cast("decimal(30,0)")
    pct = (F.signum(profit.cast("double")) * F.signum(revenue.cast("double"))).cast("int") * hundredths / 100
    pct = pct.cast(SUM_MONEY)
    if zero_value is None:
        return pct
    return F.coalesce(pct, F.lit(zero_value).cast(SUM_MONEY))


def head(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    """Top-k by ``order``; ``limit=None`` keeps every row (no sort is forced)."""
    if limit is None:
        return df
    return df.orderBy(*order).limit(limit)
