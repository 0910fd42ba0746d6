"""Column arithmetic for features and scores. No expression fails on nulls or division by zero."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
"""A column or its name."""

SCORE_DECIMALS = 4
MEASURE_DECIMALS = 8
RATING_SCALE = 400.0
SLOPE_DAYS = 30.0


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(*terms: Column) -> Column:
    return reduce(add, terms)


def round_score(score: ColumnOrName) -> Column:
    """Round a score for tie and threshold comparisons, so that summation order cannot affect the result."""
    return F.round(score, SCORE_DECIMALS)


def comparable_measure(measure: ColumnOrName) -> Column:
    """Round a rating or feature for tie and threshold comparisons."""
    return F.round(measure, MEASURE_DECIMALS)


def score_gap(score: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the absolute difference between two scores, or exactly 0 if they are tied after rounding."""
    is_tied = round_score(score) == round_score(other)
    return F.when(is_tied, 0.0).otherwise(F.abs(column(score) - column(other)))


def discount_by_confidence(score: ColumnOrName, confidence: ColumnOrName) -> Column:
    """Scale a score linearly from 50% at confidence 0 to 100% at confidence 100."""
    return column(score) * (0.5 + column(confidence) / 200.0)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def clamp(value: ColumnOrName, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to ``[low, high]``. Null maps to ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(column(numerator) * 100.0, denominator)


def share_where(condition: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(column(condition).cast("double"))


def weighted_mean(weights: Mapping[str, float | Column]) -> Column:
    """Return the weighted mean of the named columns, renormalized over non-null values, or null if all are null."""
    terms = [(F.col(name), weight) for name, weight in weights.items()]
    weighted_sum = total(
        *(F.nvl2(value, value * weight, F.lit(0.0)) for value, weight in terms)
    )
    total_weight = total(
        *(F.nvl2(value, F.lit(weight), F.lit(0.0)) for value, weight in terms)
    )
    return F.try_divide(weighted_sum, total_weight)


def assign_band(
    value: ColumnOrName, lower_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest lower bound the value meets, else ``default``. Null input returns null."""
    value = column(value)
    label = F.when(value.isNull(), F.lit(None).cast("string"))
    for name, lower_bound in sorted(lower_bounds.items(), key=lambda item: -item[1]):
        label = label.when(value >= lower_bound, name)
    return label.otherwise(default)


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels whose condition is true, in the given order. Return an empty string if none match."""
    return F.concat_ws(
        separator,
        *(F.when(condition, label) for label, condition in conditions.items()),
    )


def sort_names_by_score(names: Sequence[str], descending: bool = False) -> Column:
    """Return an array of the non-null columns' names, sorted by score and then by name."""
    sign = -1.0 if descending else 1.0
    entries = (
        F.struct((round_score(name) * sign).alias("score"), F.lit(name).alias("name"))
        for name in names
    )
    return F.sort_array(
        F.filter(F.array(*entries), lambda entry: entry["score"].isNotNull())
    )["name"]


def elo_win_probability(rating: ColumnOrName, opponent_rating: ColumnOrName) -> Column:
    """Return the Elo win probability, where a 400-point lead gives 10:1 odds."""
    return 1.0 / (
        1.0 + F.pow(10.0, (column(opponent_rating) - column(rating)) / RATING_SCALE)
    )


def decay_weight(age_days: ColumnOrName, half_life_days: float) -> Column:
    """Return an exponential decay weight that starts at 1 and halves every ``half_life_days``."""
    return F.pow(0.5, column(age_days) / float(half_life_days))


def smoothed_win_rate(
    wins: ColumnOrName, matches: ColumnOrName, prior_matches: float = 3.0
) -> Column:
    """Return the win rate with additive smoothing, which shrinks small samples toward 0.5."""
    return (column(wins) + prior_matches / 2.0) / (
        column(matches) + float(prior_matches)
    )


def monthly_slope(value: Column, date_col: ColumnOrName) -> Column:
    """Aggregate function: return the least-squares slope per 30 days.

    Null values are ignored. The result is null unless the remaining values cover at least two distinct dates.
    """
    epoch_days = F.when(value.isNotNull(), F.unix_date(date_col))
    return F.when(
        F.max(epoch_days) > F.min(epoch_days),
        snap_to_zero(F.regr_slope(value, epoch_days) * SLOPE_DAYS),
    )
