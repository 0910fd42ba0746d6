"""Compact sketches of id sets and rating distributions that can be compared without the source rows.

Ids use a Theta sketch and ratings use a KLL sketch. Both are built per task and merged, and together take under
200 KB regardless of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts are exact up to 2^14 ids. Beyond that, the standard error is at most 0.8% of the ids in both sets combined.
ID_SKETCH_BITS = 14
# Keeps the quantile rank error below 0.4% with 99% confidence.
RATING_SKETCH_SIZE = 800

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_SHIFT_COLUMNS = [f"{name}_shift" for name in QUANTILES]
SKETCH_SCHEMA = "rating_count bigint, ids binary, ratings binary"


def build_sketch_aggregates(id_column: str, rating_column: str) -> list[Column]:
    """Return the aggregate expressions that produce the :data:`SKETCH_SCHEMA` columns. Nulls are ignored."""
    return [
        F.count(rating_column).alias("rating_count"),
        F.theta_sketch_agg(id_column, ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_double(rating_column, RATING_SKETCH_SIZE).alias("ratings"),
    ]


def build_sketch_diff_exprs(current: str, prior: str) -> list[str]:
    """Return SQL expressions that compare two struct columns of sketches.

    They produce the ``gained``, ``lost`` and ``retained`` id counts and the :data:`QUANTILE_SHIFT_COLUMNS`. Both
    sketches sample the same ids, so an id is never falsely counted as lost. A shift is null if either side has no
    ratings.
    """

    def quantile_sql(column: str, rank: float) -> str:
        return f"if({column}.rating_count > 0, kll_sketch_get_quantile_double({column}.ratings, {rank}D), NULL)"

    return [
        f"theta_sketch_estimate(theta_difference({current}.ids, {prior}.ids)) AS gained",
        f"theta_sketch_estimate(theta_difference({prior}.ids, {current}.ids)) AS lost",
        f"theta_sketch_estimate(theta_intersection({current}.ids, {prior}.ids)) AS retained",
        *(
            f"{quantile_sql(current, rank)} - {quantile_sql(prior, rank)} AS {name}"
            for name, rank in zip(QUANTILE_SHIFT_COLUMNS, QUANTILES.values())
        ),
    ]
