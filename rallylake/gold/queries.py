"""Entry points that build individual data products from the valid rows of a delivery folder.

Functions that take a ``lake`` publish their product to it (a temporary lake by default), rejecting null or
duplicate keys, and return the published rows. To build several products, use a single
:class:`~rallylake.gold.analytics.Analytics` instance so that they share their inputs.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rallylake.gold import (
    deliveries,
    facts,
    monitoring,
    predictions,
    rating_audit,
    ratings,
    registry,
    resolution,
)
from rallylake.gold.analytics import Analytics, LazyView
from rallylake.gold.as_of import AsOf
from rallylake.gold.products import (
    PUBLISHABLE_PRODUCTS,
    Product,
    log_model_metrics,
    publish_product,
    read_product,
)
from rallylake.gold.rerating import RatingStore
from rallylake.operators.joins import left_join_all
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import scratch_scope


def match_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each match's winner and a status showing whether it is valid for analytics or why it is excluded."""
    return _build_product(spark, source_dir, Analytics.judged_matches).select(
        "match_id", "status", "winner", "winner_stated"
    )


def match_sides(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish one row per side of each valid match, with players, opponent, result, games and points."""
    return _publish(spark, source_dir, lake, "match_sides")


def player_matches(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish one row per player in each valid match, with partner, result and source ratings."""
    return _publish(spark, source_dir, lake, "player_matches")


def resolve_side_teams(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Resolve each match side to a registered team, by team ID or player memberships, and publish the mapping."""
    return _publish(spark, source_dir, lake, "resolve_side_teams").drop("match_date")


def team_resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count match sides by team resolution method."""
    return resolution.summarize_resolution(
        _build_product(spark, source_dir, Analytics.resolve_side_teams)
    )


def rating_events(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay matches chronologically and publish the rating changes of each match's four players."""
    return _publish(spark, source_dir, lake, "rating_events")


def rating_history(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each player's end-of-day rating and match record for every day they played."""
    return _publish(spark, source_dir, lake, "rating_history")


def current_ratings(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each player's computed rating, overall rank and source rating."""
    return _publish(spark, source_dir, lake, "current_ratings")


def rating_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reliability of each player's rating."""
    return _build_product(spark, source_dir, Analytics.rating_reliability)


def validate_ratings(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the rating tables, validate their arithmetic, and compare them with the source ratings per band."""
    lake = lake or Lake(spark)
    _publish(spark, source_dir, lake, *rating_audit.AUDITED_PRODUCTS)
    return rating_audit.audit_ratings(lake)


def player_pools(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the connected components of players linked by matches. Ratings are comparable within a component."""
    return _build_product(spark, source_dir, Analytics.player_pools)


def monthly_rating_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-end rating snapshots for every rated player."""
    return _build_product(spark, source_dir, Analytics.monthly_rating_snapshots)


def player_form_features(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each player's results and schedule strength over the career window and three trailing windows."""
    return _publish(spark, source_dir, lake, "player_form_features")


def player_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return consistency metrics per player and evidence window."""
    return _build_product(spark, source_dir, Analytics.player_consistency)


def player_partner_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return partner dependence metrics per player and evidence window."""
    return _build_product(spark, source_dir, Analytics.player_partner_context)


def assessment_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's latest skill assessment and its recent trend."""
    return _build_product(spark, source_dir, Analytics.assessment_trends)


def player_development(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each player's rating trend, experience growth and momentum."""
    return _publish(spark, source_dir, lake, "player_development")


def team_form_features(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each team's results, consistency and performance under pressure, per evidence window."""
    return _publish(spark, source_dir, lake, "team_form_features")


def partnership_effectiveness(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each partnership's performance relative to its players' individual records."""
    return _publish(spark, source_dir, lake, "partnership_effectiveness")


def partnership_continuity(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each partnership's duration, regularity, exclusivity and rating gain."""
    return _publish(spark, source_dir, lake, "partnership_continuity")


def feature_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the description and non-null coverage of each player, team and partnership feature."""
    feature_dfs = _build_products(
        spark, source_dir, *(getattr(Analytics, name) for name in registry.FEATURES)
    )
    return registry.compute_feature_coverage(dict(zip(registry.FEATURES, feature_dfs)))


def player_data_confidence(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a confidence score for the completeness and reliability of each player's data."""
    return _publish(spark, source_dir, lake, "player_data_confidence")


def team_data_confidence(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a confidence score for the completeness and reliability of each team's data."""
    return _publish(spark, source_dir, lake, "team_data_confidence")


def baseline_predictions(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish source-rating predictions for every completed match, with a chronological train/validation split."""
    return _publish(spark, source_dir, lake, "baseline_predictions")


def match_training_set(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish one row per completed match with the differences between its teams' features."""
    return _publish(spark, source_dir, lake, "match_training_set")


def model_metrics(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Evaluate the baseline predictions per split and append the results to the lake's ``model_metrics`` log."""
    lake = lake or Lake(spark)
    metrics = _build_product(spark, source_dir, Analytics.model_metrics)
    return log_model_metrics(
        lake,
        predictions.BASELINE_MODEL,
        metrics,
        Lineage("model_metrics", lake.release).run_id,
    )


def calibration_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the baseline's predicted win probabilities with the observed win rates."""
    return _build_product(spark, source_dir, Analytics.calibration_bands)


def rating_baseline_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare how well the computed and source ratings predict the same matches."""
    return _build_product(spark, source_dir, Analytics.rating_baseline_comparison)


def player_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return eight measures for each active player as percentiles (0-100) within their country."""
    return _build_product(spark, source_dir, Analytics.player_percentiles)


def player_scorecards(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each active player's current score and development potential."""
    return _publish(spark, source_dir, lake, "player_scorecards").drop("top_risks")


def national_rankings(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish rankings of active players within their country, overall and by gender."""
    return _publish(spark, source_dir, lake, "national_rankings")


def team_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each active team as eligible, needing review or ineligible, with the reason for any exclusion."""
    return _build_product(spark, source_dir, Analytics.team_eligibility)


def team_score_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each active team's percentiles within its peer group, and its combined confidence."""
    return _build_product(spark, source_dir, Analytics.team_score_components)


def team_scorecards(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each active team's final selection score."""
    return _publish(spark, source_dir, lake, "team_scorecards").drop("top_risks")


def scorecard_risks(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the risk flags of every player and team. Also publishes the scorecards, including their top risks."""
    return _publish(
        spark,
        source_dir,
        lake,
        "scorecard_risks",
        "player_scorecards",
        "team_scorecards",
    )


def team_candidates(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the top six teams per country and category, including those that need review."""
    return _publish(spark, source_dir, lake, "team_candidates")


def team_recommendations(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each eligible team's rank, roster slot and closest alternative."""
    return _publish(spark, source_dir, lake, "team_recommendations")


def selection_sensitivity(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the ranks of eligible teams under six weighting scenarios."""
    return _publish(spark, source_dir, lake, "selection_sensitivity")


def recommendation_explanations(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish an explanation of each recommendation for human review."""
    return _publish(spark, source_dir, lake, "recommendation_explanations")


def rerate_late_delivery(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store the ratings from before the latest delivery, apply it incrementally, and return the affected ratings."""
    analytics = Analytics(
        CleanRelease.from_folder(spark, source_dir), wanted=[Analytics.foursomes]
    )
    matches = ratings.add_batch_sequence(
        analytics.foursomes(), analytics.release.table("batches")
    )
    prior_matches, new_matches = deliveries.split_latest_delivery(
        matches, analytics.release
    )
    store = RatingStore(lake or Lake(spark))
    with scratch_scope(spark):
        store.apply(prior_matches)
    return store.apply(new_matches)


def restate_monthly_facts(
    spark: SparkSession, source_dir: str, lake: Lake | None = None, days_back: int = 90
) -> DataFrame:
    """Store match sides by month, apply the latest delivery, and return monthly totals as of a cutoff date.

    The cutoff is ``days_back`` days before the last match.
    """
    analytics = Analytics(
        CleanRelease.from_folder(spark, source_dir), wanted=[Analytics.lineups]
    )
    played_matches, as_of = analytics.get_all(Analytics.played_matches, Analytics.as_of)
    prior_sides, new_sides = map(
        facts.match_sides,
        deliveries.split_latest_delivery(played_matches, analytics.release),
    )
    store = deliveries.get_side_store(lake or Lake(spark))
    store.restate(prior_sides)
    months = deliveries.restate_sides(store, new_sides)
    cutoff_date = date.fromordinal(
        max((as_of.day or date.min).toordinal() - days_back, 1)
    )
    return left_join_all(
        months, deliveries.MONTH, deliveries.compute_monthly_totals(store, cutoff_date)
    ).fillna(0)


def approx_rating_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of the source player ratings."""
    return monitoring.estimate_rating_quantiles(
        monitoring.get_dated_slots(CleanRelease.from_folder(spark, source_dir))
    )


def approx_active_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct player counts per region, by month and overall."""
    return monitoring.estimate_active_players(
        monitoring.get_dated_slots(CleanRelease.from_folder(spark, source_dir))
    )


def _build_product(
    spark: SparkSession, source_dir: str, product: LazyView
) -> DataFrame:
    return _build_products(spark, source_dir, product)[0]


def _build_products(
    spark: SparkSession, source_dir: str, *products: LazyView
) -> list[DataFrame]:
    return Analytics(
        CleanRelease.from_folder(spark, source_dir), wanted=products
    ).get_all(*products)


def _publish(
    spark: SparkSession, source_dir: str, lake: Lake | None, *names: str
) -> DataFrame:
    """Publish the named products and return the first. ``_as_of_date`` is null if none depends on the as-of date."""
    lake = lake or Lake(spark)
    lineage = Lineage(names[0], lake.release)

    def publish_and_read(product: Product, df: DataFrame) -> DataFrame:
        as_of = analytics.as_of() if analytics.needs(Analytics.as_of) else AsOf(None)
        publish_product(lake, product, df, lineage, as_of, analytics.method.scenario)
        return read_product(lake, product)

    sinks = {
        PUBLISHABLE_PRODUCTS[name].source: partial(
            publish_and_read, PUBLISHABLE_PRODUCTS[name]
        )
        for name in names
    }
    analytics = Analytics(CleanRelease.from_folder(spark, source_dir), sinks=sinks)
    with scratch_scope(spark):
        return analytics.get_all(*sinks)[0]
