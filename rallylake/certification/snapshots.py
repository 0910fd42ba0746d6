"""Summary metrics and sketches of a release, stored as JSON snapshots for comparison with later releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylake.certification.fitness import get_active_teams
from rallylake.certification.sketches import (
    QUANTILE_SHIFT_COLUMNS,
    SKETCH_SCHEMA,
    build_sketch_diff_exprs,
    build_sketch_aggregates,
)
from rallylake.certification.structure import row_counts
from rallylake.certification.thresholds import Thresholds
from rallylake.functions.hashing import schema_hash
from rallylake.functions.reading import read_number
from rallylake.functions.scoring import comparable_measure
from rallylake.operators.joins import left_join_all, union_all
from rallylake.sources.catalog import PLAYERS, SIDES, SLOTS, SOURCES
from rallylake.sources.layout import Layout
from rallylake.sources.logs import LogSpec
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import create_literal_df

SNAPSHOT_SCHEMA = f"metric string, amount double, source_table string, schema_hash string, {SKETCH_SCHEMA}"
RELEASE_METRICS = LogSpec(
    "release_metrics", "metric string, amount double", required=("metric",)
)

_RATING_COLUMNS = {
    PLAYERS: "rating",
    SIDES: "average_team_rating",
    SLOTS: "player_rating_at_match",
}


def compute_release_metrics(
    raw: RawRelease, mean_over_players: bool = False
) -> DataFrame:
    """Return row counts, player status shares, mean rating and candidate pool size as ``metric``/``amount`` rows.

    ``mean_rating`` weights every status equally, so that a change in the status distribution is not mistaken for
    rating drift. With ``mean_over_players`` it weights every player equally instead.
    """
    row_counts_df = row_counts(raw).selectExpr(
        "concat('rows:', source_table) AS metric", "double(row_count) AS amount"
    )
    players_df = raw.tidied(PLAYERS)
    status_stats_df = players_df.groupBy(
        F.expr("coalesce(player_status, 'UNKNOWN') AS status")
    ).agg(
        F.expr(f"try_divide(count(*), {players_df.count()}L) AS share"),
        F.expr("count(rating) AS rated"),
        F.expr(f"count({read_number('rating')}) AS readable"),
        F.expr(f"avg({read_number('rating')}) AS mean_rating"),
    )
    mean_sql = (
        "try_divide(sum(mean_rating * readable), sum(readable))"
        if mean_over_players
        else "avg(mean_rating)"
    )
    overall_df = status_stats_df.selectExpr(
        "coalesce(max(share) FILTER (WHERE status = 'ACTIVE'), 0) AS active_rate",
        "double(coalesce(sum(rated), 0)) AS rated_players",
        f"{mean_sql} AS mean_rating",
    )
    candidates_df = get_active_teams(raw).filter("sides > 0")
    return union_all(
        [
            row_counts_df,
            status_stats_df.selectExpr(
                "concat('status:', status) AS metric", "share AS amount"
            ),
            overall_df.unpivot([], overall_df.columns, "metric", "amount"),
            candidates_df.selectExpr(
                "'candidate_teams' AS metric",
                "double(coalesce(sum(records), 0)) AS amount",
            ),
        ]
    )


def compute_schema_hashes(raw: RawRelease) -> DataFrame:
    """Return the ``schema_hash`` of every ``source_table``."""
    hashes = (
        (layout.name, schema_hash(df.schema))
        for layout, df in zip(SOURCES, raw.open(*SOURCES))
    )
    return create_literal_df(
        raw.spark, hashes, "source_table string, schema_hash string"
    )


def build_source_sketches(raw: RawRelease) -> DataFrame:
    """Build sketches of each ``source_table``'s keys and, if it has a rating column, its parseable ratings."""

    def select_key_and_rating(layout: Layout) -> DataFrame:
        rating_sql = (
            layout[_RATING_COLUMNS[layout]].read_sql
            if layout in _RATING_COLUMNS
            else "NULL"
        )
        columns = (
            f"'{layout.name}' AS source_table",
            f"{layout.key} AS key",
            f"double({rating_sql}) AS rating",
        )
        return raw.tidied(layout).selectExpr(*columns)

    # Add a null placeholder row per source so that empty sources still get sketches.
    placeholders = ((layout.name, None, None) for layout in SOURCES)
    placeholders = create_literal_df(
        raw.spark, placeholders, "source_table string, key bigint, rating double"
    )
    return (
        union_all([placeholders, *map(select_key_and_rating, SOURCES)])
        .groupBy("source_table")
        .agg(*build_sketch_aggregates("key", "rating"))
    )


def write_snapshot(raw: RawRelease, path: str) -> DataFrame:
    """Write the metrics, schema hashes and sketches as JSON Lines to a new directory, and read them back."""
    sources_df = compute_schema_hashes(raw).join(
        build_source_sketches(raw), "source_table"
    )
    snapshot_df = compute_release_metrics(raw).unionByName(
        sources_df, allowMissingColumns=True
    )
    snapshot_df.hint("rebalance").write.json(path)
    return read_snapshot(raw.spark, path)


def read_snapshot(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).json(list(paths), mode="FAILFAST")


def get_snapshot_metrics(snapshot_df: DataFrame) -> DataFrame:
    return snapshot_df.filter("metric IS NOT NULL").select("metric", "amount")


def find_schema_mismatches(snapshot_df: DataFrame, peers_df: DataFrame) -> DataFrame:
    """Return the ``source_table`` names whose schema hash differs from that in any peer snapshot."""
    peer_hashes_df = peers_df.selectExpr("source_table", "schema_hash AS other_hash")
    return (
        snapshot_df.join(peer_hashes_df, "source_table")
        .filter("schema_hash <> other_hash")
        .select("source_table")
        .distinct()
    )


def measure_drift(
    current_df: DataFrame,
    prior_df: DataFrame | None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Measure the drift between current and prior metrics. A metric missing from one side is treated as 0 there.

    A metric that cannot be compared has status WARN, as do all metrics when there is no prior snapshot.
    """
    joined_df = get_snapshot_metrics(current_df).selectExpr(
        "metric", "struct(amount) AS now"
    )
    if prior_df is None:
        joined_df = joined_df.selectExpr(
            "*", "named_struct('amount', double(NULL)) AS before"
        )
    else:
        joined_df = joined_df.join(
            get_snapshot_metrics(prior_df).selectExpr(
                "metric", "struct(amount) AS before"
            ),
            "metric",
            "full",
        )
    amounts_df = joined_df.filter("metric <> 'rated_players'").selectExpr(
        "metric",
        "nvl2(now, now.amount, 0D) AS current_amount",
        "nvl2(before, before.amount, 0D) AS prior_amount",
    )

    kind = F.substring_index("metric", ":", 1)
    current = F.col("current_amount")
    prior = F.col("prior_amount")
    drift = (
        F.when(kind == "rows", F.abs(current - prior) / F.greatest(prior, F.lit(1.0)))
        .when(kind == "candidate_teams", F.try_divide(current, prior))
        .otherwise(F.abs(current - prior))
    )
    comparable_drift = comparable_measure("drift")
    within_threshold = (
        F.when(kind == "rows", comparable_drift <= thresholds.max_row_drift)
        .when(kind == "status", comparable_drift <= thresholds.max_status_drift)
        .when(
            kind == "active_rate", comparable_drift <= thresholds.max_active_rate_drift
        )
        .when(kind == "mean_rating", comparable_drift <= thresholds.max_rating_drift)
        .when(
            kind == "candidate_teams",
            comparable_drift >= thresholds.min_candidate_ratio,
        )
    )
    return amounts_df.withColumn("drift", drift).withColumn(
        "status", _status_column(within_threshold)
    )


def measure_turnover(
    current_df: DataFrame, prior_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Estimate each source's gained, lost and retained keys and its rating quantile shifts between two snapshots.

    Row counts cannot detect lost rows that are offset by new ones, and a mean cannot detect a change in rating spread.
    ``key_status`` checks ``lost_rate``, the fraction of prior keys lost. ``rating_status`` checks ``largest_shift`` and
    is null for sources without a rating column. The status is WARN when no comparison is possible, for example when
    the prior snapshot has no sketches.
    """
    current_sketches_df, prior_sketches_df = (
        snapshot_df.filter("ids IS NOT NULL").selectExpr(
            "source_table", f"struct(rating_count, ids, ratings) AS {alias}"
        )
        for alias, snapshot_df in (("now", current_df), ("before", prior_df))
    )
    turnover_df = (
        left_join_all(current_sketches_df, "source_table", prior_sketches_df)
        .selectExpr("source_table", *build_sketch_diff_exprs("now", "before"))
        .withColumns(
            {
                "lost_rate": F.expr("lost / greatest(lost + retained, 1)"),
                "largest_shift": F.greatest(*map(F.abs, QUANTILE_SHIFT_COLUMNS)),
            }
        )
    )
    has_ratings = F.col("source_table").isin(
        *(layout.name for layout in _RATING_COLUMNS)
    )
    return turnover_df.withColumns(
        {
            "key_status": _status_column(
                comparable_measure("lost_rate") <= thresholds.max_lost_key_rate
            ),
            "rating_status": F.when(
                has_ratings,
                _status_column(F.col("largest_shift") <= thresholds.max_quantile_shift),
            ),
        }
    )


def _status_column(condition: Column) -> Column:
    return F.when(condition, "PASS").when(~condition, "FAIL").otherwise("WARN")
