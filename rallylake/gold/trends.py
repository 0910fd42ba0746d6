"""Aggregates over a lookback window, evaluated on a single date or as a rolling window per entity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rallylake.functions.scoring import SLOPE_DAYS, monthly_slope, snap_to_zero

_CALENDAR_DAYS = 10_000 * 366


class RollingMeasure(NamedTuple):
    """An aggregate of the SQL expression ``value`` over rows that are ``min_age`` to ``max_age`` days old.

    ``function`` is one of ``sum``, ``min``, ``max``, ``min_by``, ``max_by`` or ``slope``. ``min_by`` and ``max_by``
    return the earliest and latest value and assume one row per entity and day. ``slope`` is the least-squares change
    per 30 days and is null with fewer than two distinct dates. Nulls are ignored, and an empty window yields null.
    """

    value: str
    function: str = "sum"
    max_age: int | None = None
    min_age: int = 0

    def of(self, value: Column, date_col: str) -> Column:
        if self.function == "slope":
            return monthly_slope(value, date_col)
        order_args = (
            [F.when(value.isNotNull(), F.col(date_col))]
            if self.function.endswith("_by")
            else []
        )
        return getattr(F, self.function)(value, *order_args)

    def at_age(self, age: Column, date_col: str) -> Column:
        """Aggregate the rows whose ``age`` in days falls within the lookback window."""
        return self.of(
            F.when(age.between(self.min_age, self.reach), F.expr(self.value)), date_col
        )

    @property
    def reach(self) -> int:
        return _CALENDAR_DAYS if self.max_age is None else self.max_age


def compute_rolling_measures(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    measures: Mapping[str, RollingMeasure],
    dates_between: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute each key's measures on every ``as_of_date`` from its first row on, without duplicating facts per date.

    Facts are pre-aggregated to one row per key and day, so even a hot key is bounded by the number of days. Each daily
    row is followed by a placeholder row for every as-of date before the next daily row. ``dates_between`` returns the
    as-of dates in a period, which may be open-ended. The placeholders then get their measures from range window frames.
    """
    daily_df = df.groupBy(*keys, F.col(date_col).alias("_date")).agg(
        *(
            _daily_aggregate(measure, date_col).alias(name)
            for name, measure in measures.items()
        )
    )
    history_window = Window.partitionBy(*keys).orderBy("_date")
    daily_df = daily_df.withColumns(
        {
            "_until": F.date_sub(F.lead("_date").over(history_window), 1),
            "_pause": F.datediff("_date", F.lag("_date").over(history_window)),
        }
    )
    # Reset the day offset after any gap longer than every slope window, so outlier dates cause no loss of precision.
    max_slope_lookback = max(
        (measure.reach for measure in measures.values() if measure.function == "slope"),
        default=0,
    )
    origin_date = F.max(
        F.expr(f"if(_pause <= {max_slope_lookback}, NULL, _date)")
    ).over(history_window)
    as_of_dates = F.coalesce(dates_between(F.col("_date"), F.col("_until")), F.array())
    exploded_df = daily_df.withColumn(
        "_offset", F.datediff("_date", origin_date)
    ).select(
        "*",
        F.posexplode(F.concat(F.array("_date"), as_of_dates)).alias(
            "_stop", "as_of_date"
        ),
    )

    day_window = Window.partitionBy(*keys).orderBy("_day")
    rolling_df = exploded_df.withColumn("_day", F.unix_date("as_of_date")).withColumns(
        {
            name: _rolling_aggregate(
                measure, F.expr(f"if(_stop = 0, {name}, NULL)"), day_window
            )
            for name, measure in measures.items()
        }
    )
    return rolling_df.filter("_stop > 0").select(*keys, "as_of_date", *measures)


def _daily_aggregate(measure: RollingMeasure, date_col: str) -> Column:
    value = F.expr(measure.value)
    if measure.function != "slope":
        return measure.of(value, date_col)
    return F.struct(
        F.count(value).cast("double").alias("count"), F.sum(value).alias("sum")
    )


def _rolling_aggregate(
    measure: RollingMeasure, daily_value: Column, day_window: WindowSpec
) -> Column:
    frame_start = (
        Window.unboundedPreceding if measure.max_age is None else -measure.max_age
    )
    frame = day_window.rangeBetween(frame_start, -measure.min_age)
    if measure.function != "slope":
        return measure.of(daily_value, "_date").over(frame)

    count = daily_value["count"]
    total = daily_value["sum"]
    day = F.when(count > 0, F.col("_offset"))
    n, sum_x, sum_xx, sum_y, sum_xy = (
        F.sum(term).over(frame)
        for term in (count, count * day, count * day * day, total, total * day)
    )
    slope = (
        F.try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
        * SLOPE_DAYS
    )
    return F.when(F.max(day).over(frame) > F.min(day).over(frame), snap_to_zero(slope))
