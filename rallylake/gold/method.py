"""Configurable parameters for the rating and selection method."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

METHOD_VERSION = "1.0"

TEAM_COMPONENTS = ("partnership", "player_strength", "prediction", "confidence")

# Team component weights for each selection scenario, in TEAM_COMPONENTS order.
SCENARIOS = {
    "BALANCED": (0.35, 0.30, 0.20, 0.15),
    "PERFORMANCE_HEAVY": (0.45, 0.20, 0.25, 0.10),
    "RATING_HEAVY": (0.15, 0.50, 0.20, 0.15),
    "RECENT_FORM_HEAVY": (0.20, 0.15, 0.50, 0.15),
    "CONFIDENCE_CONSERVATIVE": (0.15, 0.15, 0.20, 0.50),
    "DEVELOPMENT_ORIENTED": (0.15, 0.45, 0.10, 0.30),
}

# Weights for the composite scores on a player's scorecard.
PERFORMANCE_WEIGHTS = {
    "expectation_pct": 0.35,
    "games_pct": 0.25,
    "form_pct": 0.25,
    "schedule_pct": 0.15,
}
PLAYER_WEIGHTS = {
    "performance": 0.35,
    "rating_strength": 0.30,
    "consistency": 0.15,
    "development": 0.10,
    "confidence": 0.10,
}
POTENTIAL_WEIGHTS = {"momentum_pct": 0.5, "headroom_pct": 0.3, "confidence": 0.2}


@dataclass(frozen=True)
class EloConfig:
    """Parameters for doubles Elo ratings.

    Attributes:
        experience: pairs of a minimum prior match count and the ``k_factor`` multiplier that applies from that count.
        matches_per_task: the maximum number of matches processed as one sequence. It does not affect results.
    """

    initial: float = 1500.0
    floor: float = 1000.0
    ceiling: float = 3000.0
    k_factor: float = 32.0
    experience: tuple[tuple[int, float], ...] = (
        (0, 1.5),
        (10, 1.25),
        (25, 1.0),
        (75, 0.8),
    )
    matches_per_task: int = 500_000


@dataclass(frozen=True)
class Seats:
    """The number of teams selected per country and category."""

    primary: int = 1
    alternate: int = 2
    watchlist: int = 3

    @property
    def total(self) -> int:
        return self.primary + self.alternate + self.watchlist


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for a scoring run.

    Attributes:
        side_confidence_scale: multiplier for a team's side attribution confidence. That signal ranges from 0 to 1 while
            the other confidence signals range up to 100, so the default lowers every team's composite score. Use 100
            to put them on the same scale.
    """

    scenario: str = "BALANCED"
    ratings: EloConfig = EloConfig()
    seats: Seats = Seats()
    train_fraction: float = 0.8
    side_confidence_scale: float = 1.0
    player_weights: Mapping[str, float] = field(default_factory=PLAYER_WEIGHTS.copy)
    potential_weights: Mapping[str, float] = field(
        default_factory=POTENTIAL_WEIGHTS.copy
    )

    def __post_init__(self):
        if self.scenario not in SCENARIOS:
            raise ValueError(
                f"Unknown scenario {self.scenario!r}; choose one of {', '.join(SCENARIOS)}"
            )
        if not 0 < self.train_fraction <= 1:
            raise ValueError("train_fraction must be above 0 and at most 1")

    @property
    def team_weights(self) -> dict[str, float]:
        return dict(zip(TEAM_COMPONENTS, SCENARIOS[self.scenario]))
