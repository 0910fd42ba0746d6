"""Data quality thresholds that a raw release must meet."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Certification thresholds. Defaults suit a development-sized release; see :data:`PROFILES` for stricter sets."""

    # Fractions of the player table.
    min_active_rate: float = 0.6
    max_idle_rate: float = 0.35
    min_rating_coverage: float = 0.7
    min_confidence_coverage: float = 0.5

    # Minimum sample and cohort sizes. A cohort is a country, or a country and a division.
    min_viable_teams: int = 10
    min_team_matches: int = 3
    min_assessments: int = 2
    min_assessed_players: int = 1
    min_ranked_players: int = 25
    min_selectable_players: int = 7
    min_repeat_partnerships: int = 5
    min_candidate_teams: int = 3
    # Whether an empty target cohort fails the pathway rules, as an undersized one does.
    require_every_cohort: bool = False

    # Fraction of structural rules that may fail and still be treated as routine data quality issues.
    max_structure_failure_rate: float = 0.25

    # Allowed drift from a baseline snapshot.
    max_row_drift: float = 0.01
    max_status_drift: float = 0.05
    max_active_rate_drift: float = 0.2
    max_rating_drift: float = 0.25
    min_candidate_ratio: float = 0.5
    max_lost_key_rate: float = 0.01
    max_quantile_shift: float = 25.0


PROFILES = {
    "development": Thresholds(),
    "validation": Thresholds(
        min_viable_teams=75,
        min_team_matches=8,
        min_assessments=3,
        min_ranked_players=150,
        min_selectable_players=25,
        min_repeat_partnerships=50,
        min_candidate_teams=10,
    ),
    "production": Thresholds(
        min_viable_teams=300,
        min_team_matches=12,
        min_assessments=4,
        min_ranked_players=500,
        min_selectable_players=60,
        min_repeat_partnerships=200,
        min_candidate_teams=25,
    ),
}
