"""Column expressions for dates and date ranges. Bounds are inclusive, and a null bound is open-ended."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylake.functions.scoring import ColumnOrName, column


def day_literal(day: date | None) -> Column:
    """Return a date literal, or a null of type date if ``day`` is ``None``."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS date)")


def coalesce_start_date(start: ColumnOrName) -> Column:
    """Replace a null (open-ended) start date with ``date.min``."""
    return F.coalesce(start, day_literal(date.min))


def coalesce_end_date(end: ColumnOrName) -> Column:
    """Replace a null (open-ended) end date with ``date.max``."""
    return F.coalesce(end, day_literal(date.max))


def period_contains(
    start: ColumnOrName, end: ColumnOrName, day: ColumnOrName
) -> Column:
    """Check whether the period contains ``day``. Never null: a null ``day`` matches only if both bounds are null."""
    start = column(start)
    end = column(end)
    day = column(day)
    return (
        (start.isNull() | (start <= day)) & (end.isNull() | (end >= day))
    ).eqNullSafe(True)
