"""Definitions of the gold data products, and helpers to publish and read their tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.gold.analytics import Analytics, LazyView
from rallylake.gold.as_of import AsOf
from rallylake.gold.method import METHOD_VERSION
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.logs import LogSpec

MODEL_METRICS = LogSpec(
    "model_metrics",
    "model string, model_version string, split_name string, row_count bigint, accuracy double, precision_score double, "
    "recall_score double, f1_score double, log_loss double, brier_score double, roc_auc double",
    required=("model", "model_version", "split_name", "row_count"),
)
METADATA_COLUMNS = ("_run_id", "_as_of_date", "_scenario")


class Product(NamedTuple):
    name: str
    key: tuple[str, ...]
    comment: str

    @property
    def table(self) -> str:
        return f"gold/{self.name}"

    @property
    def source(self) -> LazyView:
        return getattr(Analytics, self.name)


def _index_by_name(products: Iterable[Product]) -> dict[str, Product]:
    return {product.name: product for product in products}


PRODUCTS = _index_by_name(
    [
        Product(
            "match_sides", ("match_id", "team_number"), "Each side of each sound match"
        ),
        Product(
            "player_matches",
            ("match_id", "player_id"),
            "Each player of each sound match",
        ),
        Product(
            "resolve_side_teams",
            ("side_id",),
            "The standing team behind each match side",
        ),
        Product(
            "rating_events",
            ("match_id", "player_id"),
            "How each match moved each player's rating",
        ),
        Product(
            "rating_history",
            ("player_id", "rating_date"),
            "Ratings at the end of each day played",
        ),
        Product(
            "current_ratings",
            ("player_id",),
            "Current rating and overall rank of each player",
        ),
        Product(
            "player_form_features",
            ("player_id", "evidence_window"),
            "Player results per evidence window",
        ),
        Product(
            "player_development",
            ("player_id",),
            "Rating trend, experience and momentum of each player",
        ),
        Product(
            "team_form_features",
            ("team_id", "evidence_window"),
            "Team results per evidence window",
        ),
        Product(
            "partnership_effectiveness",
            ("partnership_key",),
            "How well two players do together",
        ),
        Product(
            "player_data_confidence",
            ("player_id",),
            "Trust in the data behind each player",
        ),
        Product(
            "team_data_confidence", ("team_id",), "Trust in the data behind each team"
        ),
        Product(
            "match_training_set",
            ("match_id",),
            "Labelled differences between the teams of each match",
        ),
        Product(
            "baseline_predictions",
            ("match_id",),
            "Match outcomes predicted from delivered ratings",
        ),
        Product(
            "model_metrics", ("split_name",), "Quality of the baseline predictions"
        ),
        Product(
            "player_scorecards",
            ("player_id",),
            "Strength and potential of each selectable player",
        ),
        Product(
            "national_rankings",
            ("ranking_group", "player_id"),
            "Player ranks within each country",
        ),
        Product("team_scorecards", ("team_id",), "Selection score of each living team"),
        Product("team_candidates", ("team_id",), "Shortlist per country and category"),
        Product(
            "team_recommendations", ("team_id",), "Rank and seat of each eligible team"
        ),
        Product(
            "selection_sensitivity",
            ("team_id", "scenario"),
            "Ranks under each set of weights",
        ),
        Product(
            "recommendation_explanations",
            ("team_id",),
            "Why each team stands where it does",
        ),
    ]
)

ELIGIBILITY_PRODUCT = Product(
    "team_eligibility", ("team_id",), "The players and eligibility of each living team"
)
AUXILIARY_PRODUCTS = (
    ELIGIBILITY_PRODUCT,
    Product("rating_reliability", ("player_id",), "How far each rating can be trusted"),
    Product(
        "team_score_components", ("team_id",), "The components of each team's score"
    ),
    Product(
        "scorecard_risks",
        ("entity_type", "entity_id", "risk"),
        "The risks behind each scorecard",
    ),
)
"""Published with the main products so that a recommendation can be traced to its players, components and risks."""

DETAIL_PRODUCTS = (
    Product(
        "partnership_continuity",
        ("player_one", "player_two"),
        "How steadily each pair plays together",
    ),
    Product(
        "player_consistency",
        ("player_id", "evidence_window"),
        "Player steadiness per evidence window",
    ),
    Product(
        "player_partner_context",
        ("player_id", "evidence_window"),
        "Partner variety per evidence window",
    ),
    Product(
        "assessment_trends", ("player_id",), "Latest skill assessment and its trend"
    ),
    Product(
        "player_percentiles",
        ("player_id",),
        "Player measures placed within each country",
    ),
    Product(
        "calibration_bands",
        ("split_name", "band"),
        "Predicted against observed win rates",
    ),
)
"""Intermediate scoring results, published on request."""

PUBLISHABLE_PRODUCTS = PRODUCTS | _index_by_name(
    [*AUXILIARY_PRODUCTS, *DETAIL_PRODUCTS]
)


def publish_product(
    lake: Lake,
    product: Product,
    df: DataFrame,
    lineage: Lineage,
    as_of: AsOf,
    scenario: str,
) -> int:
    """Add metadata columns and overwrite the product's table, rejecting null or duplicate keys.

    Returns the row count read back from the table.
    """
    return lake.replace_keyed(
        product.table,
        df.withColumns(
            dict(
                zip(
                    METADATA_COLUMNS,
                    (F.lit(lineage.run_id), as_of.column, F.lit(scenario)),
                )
            )
        ),
        product.key,
        product.comment,
        as_of_date=as_of.day and as_of.day.isoformat(),
        scenario=scenario,
        method_version=METHOD_VERSION,
        **lineage.properties(),
    )


def read_product(lake: Lake, product: Product, run_id: str | None = None) -> DataFrame:
    """Read a published product without its metadata columns."""
    return lake.read(product.table, run_id).drop(*METADATA_COLUMNS)


def log_model_metrics(
    lake: Lake, model_name: str, metrics: DataFrame, run_id: str
) -> DataFrame:
    """Append a model's metrics to the shared metrics log and return the run's rows for that model."""
    log_entries = metrics.select(
        F.lit(model_name).alias("model"),
        F.lit(METHOD_VERSION).alias("model_version"),
        "*",
    )
    run_metrics = lake.append_log(MODEL_METRICS, log_entries, run_id)
    return run_metrics.filter(F.col("model") == model_name).drop(
        "model", "model_version"
    )
