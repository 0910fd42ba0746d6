"""Risk definitions for player and team scorecards."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import SCORE_DECIMALS, concat_matching_labels, total

WEAK_COMPONENT_THRESHOLD = 40
LOW_CONFIDENCE_THRESHOLD = 60
MAX_PLAYER_RISKS = 3


class Risk(NamedTuple):
    """A SQL predicate and the penalty points a team receives when it matches."""

    applies_when: str
    points: int = 0


def _is_below_threshold(score_col: str, threshold: int) -> str:
    return f"round({score_col}, {SCORE_DECIMALS}) < {threshold}"


TEAM_RISKS = {
    "membership_overlap": Risk("has_overlap", 15),
    "limited_evidence": Risk("evidence = 'LIMITED'", 10),
    "no_evidence": Risk("evidence = 'NONE'", 20),
    "non_attributable_history": Risk(
        "(member_count = 2 AND NOT has_overlap AND evidence <> 'NONE' AND attributable) IS NOT TRUE",
        15,
    ),
    "low_confidence": Risk(
        _is_below_threshold("confidence", LOW_CONFIDENCE_THRESHOLD), 10
    ),
    "quality_limitations": Risk(_is_below_threshold("data_confidence", 100)),
}
PLAYER_RISKS = {
    **{
        component: Risk(_is_below_threshold(component, WEAK_COMPONENT_THRESHOLD))
        for component in (
            "rating_strength",
            "performance",
            "consistency",
            "development",
            "confidence",
        )
    },
    "quality_limitations": Risk(_is_below_threshold("confidence", 100)),
    "limited_development_evidence": Risk("rating_slope IS NULL OR recent_count < 2"),
}


def concat_risk_names(risks: Mapping[str, Risk]) -> Column:
    """Return the comma-separated names of the risks that apply to a row, in definition order."""
    return concat_matching_labels(
        {name: F.expr(risk.applies_when) for name, risk in risks.items()}
    )


def sum_risk_points(risks: Mapping[str, Risk]) -> Column:
    return total(
        *(
            F.expr(f"if({risk.applies_when}, {risk.points}D, 0D)")
            for risk in risks.values()
        )
    )


def list_risks(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Explode the ``risks`` column into one row per entity and risk.

    ``top_risk`` is true for all team risks and for each player's first ``MAX_PLAYER_RISKS`` risks.
    """

    def explode_risks(
        df: DataFrame, entity: str, risks: Mapping[str, Risk], top_n: int
    ) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {risk.points}" for name, risk in risks.items()
        )
        exploded_df = df.filter("risks <> ''").selectExpr(
            f"{entity}_id", "posexplode(split(risks, ',')) AS (place, risk)"
        )
        return exploded_df.selectExpr(
            f"'{entity.upper()}' AS entity_type",
            f"{entity}_id AS entity_id",
            "risk",
            "place + 1 AS risk_number",
            f"CASE risk {when_clauses} END AS points",
            f"place < {top_n} AS top_risk",
        )

    return explode_risks(players, "player", PLAYER_RISKS, MAX_PLAYER_RISKS).union(
        explode_risks(teams, "team", TEAM_RISKS, len(TEAM_RISKS))
    )
