"""As-of dates for point-in-time feature and score computation.

Feature code groups by ``as_of.key(...)``, computes ages with ``as_of.age(...)`` and aggregates facts with
``as_of.totals(...)``. The same code then supports both a normal run, where the as-of date is a literal, and a
historical backfill, where it is a column and all dates are computed together.

In a backfill, rows may carry a validity period from ``known_from`` (inclusive) to ``known_before`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rallylake.functions.calendar import period_contains, day_literal
from rallylake.functions.scoring import ColumnOrName, decay_weight
from rallylake.gold.trends import RollingMeasure, compute_rolling_measures
from rallylake.operators.joins import ExpandedKey

# Evidence windows, mapped to the maximum match age in days that each one includes.
CAREER_WINDOW = "career"
RECENT_WINDOW = "trailing_90"
WINDOWS: Mapping[str, int | None] = {
    CAREER_WINDOW: None,
    "trailing_365": 365,
    "trailing_180": 180,
    RECENT_WINDOW: 90,
}

VALIDITY_COLUMNS = ("known_from", "known_before")

# Decay weights up to this many half-lives apart fit in a double. Older facts are treated as having zero weight.
_MAX_HALF_LIVES = 900


class MergeableAggregate(NamedTuple):
    """The ``sum``, ``min`` or ``max`` of a SQL expression. Partial aggregates are merged with the same function.

    For sums over evidence windows, ``half_life_days`` decays each value by its age on the as-of date.
    """

    value: str
    function: str = "sum"
    half_life_days: int | None = None

    def of(self, value: ColumnOrName) -> Column:
        return getattr(F, self.function)(
            F.expr(value) if isinstance(value, str) else value
        )

    def merge(self, left: Column, right: Column) -> Column:
        if self.function == "sum":
            return F.coalesce(left + right, left, right)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )

    def aged(self, value: Column, age_days: Column) -> Column:
        return (
            value * decay_weight(age_days, self.half_life_days)
            if self.half_life_days
            else value
        )


def count_where(condition: str = "true") -> MergeableAggregate:
    return MergeableAggregate(f"if({condition}, 1L, 0L)")


def mean_aggregates(name: str) -> dict[str, MergeableAggregate]:
    """Return the sum and count aggregates that :func:`mean` needs to average a column's non-null values."""
    return {
        f"{name}_sum": MergeableAggregate(name),
        f"{name}_count": count_where(f"{name} IS NOT NULL"),
    }


def mean(name: str) -> Column:
    return F.try_divide(f"{name}_sum", f"{name}_count")


@dataclass(frozen=True)
class AsOf:
    """A single as-of date. ``day`` is ``None`` only for a release with no dated matches."""

    day: date | None

    @property
    def column(self) -> Column:
        return day_literal(self.day)

    def key(self, *columns: str) -> list[str]:
        """Return the grouping key for results at the grain of the given columns."""
        return list(columns)

    def each(self, rows: DataFrame, start_col: str | None = None) -> DataFrame:
        """Repeat each row for every as-of date. Only a backfill skips the dates before ``start_col``."""
        return rows

    def covering(
        self, rows: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> DataFrame:
        """Repeat each row for every as-of date between its ``start`` and ``end``."""
        return rows.filter(period_contains(start, end, self.column))

    def known(self, rows: DataFrame, date_col: str) -> DataFrame:
        """Repeat each row for every as-of date on or after its ``date_col``."""
        return self.each(rows, date_col).filter(F.col(date_col) <= self.column)

    def measures(
        self,
        rows: DataFrame,
        date_col: str,
        keys: Sequence[str],
        **measures: RollingMeasure,
    ) -> DataFrame:
        """Compute measures, each over its own age range, per as-of date and key that has a row by that date."""
        agg_exprs = (
            measure.at_age(self.age(date_col), date_col).alias(name)
            for name, measure in measures.items()
        )
        return self.known(rows, date_col).groupBy(*self.key(*keys)).agg(*agg_exprs)

    def totals(
        self,
        rows: DataFrame,
        date_col: str,
        keys: Sequence[str],
        **aggs: MergeableAggregate,
    ) -> DataFrame:
        """Compute cumulative aggregates per key and as-of date, over the rows dated on or before it."""
        return _aggregate(self.known(rows, date_col), self.key(*keys), aggs)

    def window_totals(
        self, rows: DataFrame, keys: Sequence[str], **aggs: MergeableAggregate
    ) -> DataFrame:
        """Per key, as-of date and ``evidence_window``, aggregate the rows whose ``match_date`` is in the window."""
        age = self.age("match_date")
        in_window = F.isnull("window_days") | (age <= F.col("window_days"))
        windowed_df = _explode_windows(self.known(rows, "match_date")).filter(in_window)
        return windowed_df.groupBy(*self.key(*keys, "evidence_window")).agg(
            *(
                agg.of(agg.aged(F.expr(agg.value), age)).alias(name)
                for name, agg in aggs.items()
            )
        )

    def window_histograms(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str,
        **aggs: MergeableAggregate,
    ) -> DataFrame:
        """Like :meth:`window_totals`, but return a ``histogram`` array with one bin of aggregates per ``value_col`` value.

        ``value_col`` must have bounded cardinality per key. Bins are sorted ascending, nulls first. In a backfill, a
        value may have several bins, and a window with no facts may yield an empty histogram instead of no row.
        """
        grouped_bins = self.window_totals(rows, [*keys, value_col], **aggs).groupBy(
            *self.key(*keys, "evidence_window")
        )
        return grouped_bins.agg(
            F.sort_array(F.collect_list(F.struct(value_col, *aggs))).alias("histogram")
        )

    def age(self, day: ColumnOrName) -> Column:
        return F.datediff(self.column, day)

    def latest(self, rows: DataFrame, date_col: str) -> Column:
        """Return the latest ``date_col`` value on or before the as-of date."""
        return day_literal(self.known(rows, date_col).agg(F.max(date_col)).first()[0])


class MatchCutoff(AsOf):
    """An as-of date that only filters out later matches. The release date still comes from the full release."""

    def latest(self, rows: DataFrame, date_col: str) -> Column:
        return day_literal(rows.agg(F.max(date_col)).first()[0])


@dataclass(frozen=True)
class MonthEnds(AsOf):
    """Month-end dates in ``as_of_date``, starting with the month of ``first``. The last date is capped at ``day``.

    Facts are not cross-joined with months. Aggregates change only when a fact enters or exits a window, and only the
    final aggregates are expanded to the months they apply to. ``only`` optionally restricts the result to specific
    months, each given by its first day.
    """

    first: date | None
    only: tuple[date, ...] | None = None

    @property
    def column(self) -> Column:
        return F.col("as_of_date")

    def key(self, *columns: str) -> list[str]:
        return ExpandedKey([*columns, "as_of_date"])

    def each(self, rows: DataFrame, start_col: str | None = None) -> DataFrame:
        return self.covering(rows, start_col or day_literal(None), day_literal(None))

    def covering(
        self, rows: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> DataFrame:
        known_from, known_before = _validity_columns_or_null(rows)
        end = F.least(end, F.date_sub(known_before, 1), day_literal(self.day))
        return (
            rows.withColumn(
                "_month",
                F.explode(self._months_touched(F.greatest(start, known_from), end)),
            )
            .withColumn("as_of_date", self._last_day(F.col("_month")))
            .filter(self.column <= end)
            .drop("_month", *VALIDITY_COLUMNS)
        )

    def measures(
        self,
        rows: DataFrame,
        date_col: str,
        keys: Sequence[str],
        **measures: RollingMeasure,
    ) -> DataFrame:
        filtered_df = rows.filter(F.col(date_col) <= day_literal(self.day))
        return compute_rolling_measures(
            filtered_df, date_col, keys, measures, self._days_between
        )

    def totals(
        self,
        rows: DataFrame,
        date_col: str,
        keys: Sequence[str],
        **aggs: MergeableAggregate,
    ) -> DataFrame:
        unrestricted_df, restricted_df = _split_by_validity(rows, date_col)
        running_df = self._running(unrestricted_df, date_col, keys, aggs)
        if restricted_df is None:
            return running_df
        return _merge_aggregates(
            running_df, super().totals(restricted_df, date_col, keys, **aggs), aggs
        )

    def window_totals(
        self, rows: DataFrame, keys: Sequence[str], **aggs: MergeableAggregate
    ) -> DataFrame:
        """Pre-aggregate to one row per key and day, so the date range bounds each key. No further shuffle is needed."""
        unrestricted_df, restricted_df = _split_by_validity(
            rows.filter(F.col("match_date") <= day_literal(self.day)), "match_date"
        )
        daily_df = _aggregate(unrestricted_df, [*keys, "match_date"], aggs).repartition(
            *keys
        )
        series_keys = [*keys, "evidence_window"]
        sliding_df = _compute_sliding_aggregates(
            self.window_changes(daily_df, aggs), series_keys, aggs
        )
        era_age = self.age("_era_start")
        monthly_df = self.covering(sliding_df, "_from", "_until").select(
            *self.key(*series_keys),
            *(agg.aged(F.col(name), era_age).alias(name) for name, agg in aggs.items()),
        )
        if restricted_df is None:
            return monthly_df
        return _merge_aggregates(
            monthly_df, super().window_totals(restricted_df, keys, **aggs), aggs
        )

    def window_histograms(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str,
        **aggs: MergeableAggregate,
    ) -> DataFrame:
        """Sort each key's bins once, tagged with their first and last as-of date, then filter them for each month."""
        known_from, known_before = _validity_columns_or_null(rows)
        final_date = day_literal(self.day)
        start_date = F.greatest("match_date", known_from)
        expiry_date = F.least(
            F.expr("date_add(match_date, window_days + 1)"), known_before
        )
        range_cols = {
            "_from": F.least(F.last_day(start_date), final_date),
            "_until": F.when(
                expiry_date <= final_date, F.date_sub(F.trunc(expiry_date, "month"), 1)
            ).otherwise(final_date),
        }
        facts_df = _explode_windows(
            rows.filter(F.isnotnull("match_date") & (start_date <= final_date))
        ).withColumns(range_cols)
        series_keys = [*keys, "evidence_window"]
        bins_df = (
            _aggregate(
                facts_df.filter("_from <= _until"),
                [*series_keys, value_col, *range_cols],
                aggs,
            )
            .groupBy(*series_keys)
            .agg(
                F.min("_from").alias("_first"),
                F.max("_until").alias("_last"),
                F.sort_array(
                    F.collect_list(F.struct(value_col, *aggs, *range_cols))
                ).alias("_bins"),
            )
        )
        histogram_sql = "filter(_bins, bin -> bin._from <= as_of_date AND as_of_date <= bin._until) AS histogram"
        return self.covering(bins_df, "_first", "_last").selectExpr(
            *self.key(*series_keys), histogram_sql
        )

    def window_changes(
        self, daily_df: DataFrame, aggs: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Emit up to two events per daily row and window, dated by ``_from``: an entry and an exit (``_leaving``).

        Time is split into *eras*, tumbling intervals as long as the window, so a fact exits in the era after the one
        it entered in. Decay weights are relative to the era start, which keeps them within floating-point range for
        any span of dates. Only decayed values ever exit the career window, once their weight is effectively zero.
        """
        half_lives = [agg.half_life_days for agg in aggs.values() if agg.half_life_days]
        career_days = (
            _MAX_HALF_LIVES * min(half_lives)
            if half_lives
            else (date.max - date.min).days + 1
        )
        events_df = (
            _explode_windows(daily_df)
            .selectExpr("*", "explode(array(false, true)) AS _leaving")
            .selectExpr(
                "*",
                f"coalesce(window_days + 1, {career_days}) AS _length",
                "date_add(match_date, int(_leaving) * _length) AS _from",
                "date_sub(_from, pmod(unix_date(_from), _length)) AS _era_start",
            )
        )
        age = F.datediff("_era_start", "match_date")
        is_career_exit = F.col("_leaving") & F.isnull("window_days")
        return events_df.filter(
            F.col("_era_start") <= day_literal(self.day)
        ).withColumns(
            {
                name: (
                    agg.aged(F.col(name), age)
                    if agg.half_life_days
                    else F.when(~is_career_exit, F.col(name))
                )
                for name, agg in aggs.items()
            }
        )

    def latest(self, rows: DataFrame, date_col: str) -> Column:
        date_pairs = (
            self.totals(rows, date_col, [], latest=MergeableAggregate(date_col, "max"))
            .select("as_of_date", "latest")
            .collect()
        )
        latest_by_date = F.create_map(
            *(day_literal(day) for pair in date_pairs for day in pair)
        ).cast("map<date, date>")
        return F.try_element_at(latest_by_date, self.column)

    def _days_between(self, start: Column, end: Column) -> Column:
        end = F.least(end, day_literal(self.day))
        return F.filter(
            F.transform(self._months_touched(start, end), self._last_day),
            lambda day: day <= end,
        )

    def _months_touched(self, start: Column, end: Column) -> Column:
        start = F.greatest(start, day_literal(self.first))
        return F.when(
            F.lit(self.day is not None) & (start <= end),
            self._between(_month(start), _month(end)),
        )

    def _last_day(self, month_index: Column) -> Column:
        first_day = F.make_date(
            (month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
        )
        return F.least(F.last_day(first_day), day_literal(self.day))

    def _between(self, first: Column, last: Column) -> Column:
        if self.only is None:
            return F.sequence(first, last)
        selected_months = F.expr(
            f"array({', '.join(str(month.year * 12 + month.month - 1) for month in self.only)})"
        )
        return F.filter(selected_months, lambda month: month.between(first, last))

    def _running(
        self,
        rows: DataFrame,
        date_col: str,
        keys: Sequence[str],
        aggs: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        filtered_df = rows.filter(F.col(date_col) <= day_literal(self.day)).withColumn(
            "_from", F.trunc(date_col, "month")
        )
        running_window = Window.partitionBy(*keys).orderBy("_from")
        running_df = _aggregate(filtered_df, [*keys, "_from"], aggs).select(
            *keys,
            "_from",
            F.date_sub(F.lead("_from").over(running_window), 1).alias("_until"),
            *(
                agg.of(name).over(running_window).alias(name)
                for name, agg in aggs.items()
            ),
        )
        return self.covering(running_df, "_from", "_until").drop("_from", "_until")


def build_window_grid(entities_df: DataFrame, key: str, as_of: AsOf) -> DataFrame:
    """Return one row per entity and ``evidence_window``, so that entities without matches still get features."""
    return _explode_windows(as_of.each(entities_df).select(*as_of.key(key))).drop(
        "window_days"
    )


def combine_career_and_recent_features(
    features_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each entity's career features, plus ``recent_match_count`` and ``recent_win_rate``."""

    def get_window_value(name: str, window: str) -> Column:
        return F.expr(f"max(if(evidence_window = '{window}', {name}, NULL))")

    agg_exprs = [
        get_window_value(name, CAREER_WINDOW).alias(name)
        for name in features_df.columns
        if name not in (*keys, "evidence_window")
    ]
    agg_exprs += [
        get_window_value(name, RECENT_WINDOW).alias(f"recent_{name}")
        for name in ("match_count", "win_rate")
    ]
    return (
        features_df.filter(F.col("evidence_window").isin(CAREER_WINDOW, RECENT_WINDOW))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _aggregate(
    rows: DataFrame, keys: Sequence[str], aggs: Mapping[str, MergeableAggregate]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(agg.of(agg.value).alias(name) for name, agg in aggs.items())
    )


def _split_by_validity(
    rows: DataFrame, date_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split dated rows into those valid indefinitely from their date and the rest (``None`` without validity columns)."""
    rows = rows.dropna(subset=[date_col])
    if not set(VALIDITY_COLUMNS) & set(rows.columns):
        return rows, None
    known_from, known_before = _validity_columns_or_null(rows)
    is_unrestricted = known_before.isNull() & period_contains(
        known_from, day_literal(None), date_col
    )
    return rows.filter(is_unrestricted), rows.filter(~is_unrestricted)


def _merge_aggregates(
    left_df: DataFrame, right_df: DataFrame, aggs: Mapping[str, MergeableAggregate]
) -> DataFrame:
    grouped_partials = left_df.unionByName(right_df).groupBy(
        *(name for name in left_df.columns if name not in aggs)
    )
    return grouped_partials.agg(
        *(agg.of(name).alias(name) for name, agg in aggs.items())
    )


def _compute_sliding_aggregates(
    events_df: DataFrame,
    series_keys: Sequence[str],
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Compute the aggregates valid between consecutive events (``_from`` to ``_until``), skipping empty windows.

    A window contains the facts that have entered in the current era and those that have yet to exit in it. These are
    a forward and a backward running aggregate. Nothing is subtracted, so expired values leave no rounding error, and
    the approach works for ``min`` and ``max`` as well as ``sum``.
    """
    # In the career window, only decayed aggregates reset with each era.
    events_df = events_df.withColumn(
        "_era", F.expr("nvl2(window_days, _era_start, NULL)")
    )
    sort_cols = ["_era", "_era_start", "_from", "_leaving"]

    def forward_window(prefix_len: int) -> WindowSpec:
        """Return a window also partitioned by the first ``prefix_len`` sort columns. All such windows share one sort."""
        return Window.partitionBy(*series_keys, *sort_cols[:prefix_len]).orderBy(
            *sort_cols[prefix_len:]
        )

    def running_window(prefix_len: int) -> WindowSpec:
        return forward_window(prefix_len).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    backward_window = (
        forward_window(2)
        .orderBy(*map(F.desc, sort_cols[2:]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_cols = {"_until": F.date_sub(F.lead("_from").over(forward_window(0)), 1)}
    forward_cols["_inside"] = F.expr(
        "sum(if(_leaving, -int(window_days IS NOT NULL), 1))"
    ).over(running_window(0))
    backward_cols, merged_cols = {}, []
    for name, agg in aggs.items():
        entry_window = running_window(2 if agg.half_life_days else 1)
        forward_cols[f"_entered_{name}"] = agg.of(f"if(_leaving, NULL, {name})").over(
            entry_window
        )
        backward_cols[f"_staying_{name}"] = agg.of(f"if(_leaving, {name}, NULL)").over(
            backward_window
        )
        merged_cols.append(
            agg.merge(F.col(f"_entered_{name}"), F.col(f"_staying_{name}")).alias(name)
        )
    states_df = (
        events_df.withColumns(forward_cols)
        .withColumns(backward_cols)
        .filter("_inside > 0")
    )
    return states_df.select(*series_keys, "_from", "_until", "_era_start", *merged_cols)


def _explode_windows(rows: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', int({'NULL' if days is None else days})"
        for name, days in WINDOWS.items()
    )
    return rows.selectExpr(
        "*", f"stack({len(WINDOWS)}, {stack_args}) AS (evidence_window, window_days)"
    )


def _validity_columns_or_null(rows: DataFrame) -> list[Column]:
    return [
        F.col(name) if name in rows.columns else day_literal(None)
        for name in VALIDITY_COLUMNS
    ]


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1
