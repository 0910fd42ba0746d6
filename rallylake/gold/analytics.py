"""Dependency graph of the gold data products, declaring each product's build function and inputs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import map_concurrently, once
from rallylake.functions.calendar import day_literal
from rallylake.gold import (
    confidence,
    continuity,
    facts,
    player_features,
    player_scores,
    predictions,
    ratings,
    resolution,
    risks,
    selection,
    team_features,
    team_scores,
)
from rallylake.gold.as_of import AsOf, MonthEnds
from rallylake.gold.method import ScoringConfig
from rallylake.silver import views
from rallylake.silver.enrich import with_home_region
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import materialize


class LazyView:
    """A result of ``build(*inputs)`` that is cheap to recompute, so it is inlined into each consumer's query plan."""

    def __init__(
        self, build: Callable, *inputs: LazyView | Callable[[Analytics], object]
    ):
        self.build, self.inputs = build, inputs

    def __set_name__(self, owner, name: str):
        self.name = name

    def __get__(self, analytics: Analytics | None, owner):
        return self if analytics is None else partial(analytics.get, self)


class SharedView(LazyView):
    """A view that is materialized to scratch storage unless it is known to have exactly one consumer."""


class MaterializedView(LazyView):
    """A view that is always materialized.

    Use it when the consumer scans it repeatedly, or would otherwise not start computing it until the ratings finish.
    """


class EagerView(LazyView):
    """A view that is already computed when ``build`` returns."""


def _make_entity_reader(name: str) -> Callable[[Analytics], DataFrame]:
    return lambda analytics: analytics.release.table(name)


def _resolve_as_of(matches: DataFrame, cutoff: AsOf | None) -> AsOf:
    return cutoff or AsOf(matches.agg(F.max("match_date")).first()[0])


def _resolve_release_date(release: CleanRelease, cutoff: AsOf | None) -> Column:
    """Return the month of the latest batch, considering only batches up to ``cutoff`` if it is set."""
    return (
        cutoff.latest(release.table("batches"), "batch_date")
        if cutoff
        else day_literal(release.release_date())
    )


def _is_replay(analytics: Analytics) -> bool:
    return isinstance(analytics.cutoff, MonthEnds)


_RELEASE = attrgetter("release")
_CUTOFF = attrgetter("cutoff")
_METHOD = attrgetter("method")
_RATING_RULES = attrgetter("method.ratings")
_SEATS = attrgetter("method.seats")


class Analytics:
    """The data products of one release.

    Calling a product, as in ``analytics.team_scorecards()``, builds it and its dependencies once and memoizes them.

    Args:
        release: the entity tables to analyse.
        cutoff: the as-of date; later matches are excluded. Defaults to the latest match date.
        wanted: the products that will be requested, if known. Shared views with one consumer then skip materialization.
        sinks: functions that write a product and return the stored DataFrame, which downstream products then read.
    """

    matches = SharedView(facts.matches_until, _make_entity_reader("matches"), _CUTOFF)
    players = SharedView(facts.player_attributes, _make_entity_reader("players"))
    located_players = LazyView(
        with_home_region, players, _make_entity_reader("regions")
    )
    teams = MaterializedView(facts.team_attributes, _make_entity_reader("teams"))
    memberships = EagerView(views.membership_overlaps, _RELEASE)
    as_of = EagerView(_resolve_as_of, matches, _CUTOFF)
    release_date = EagerView(_resolve_release_date, _RELEASE, _CUTOFF)

    # Match facts
    lineups = SharedView(
        facts.side_lineups,
        _make_entity_reader("match_sides"),
        _make_entity_reader("match_players"),
    )
    judged_matches = LazyView(
        facts.judge_matches, matches, lineups, _make_entity_reader("match_games")
    )
    played_matches = SharedView(facts.played_matches, judged_matches)
    match_sides = LazyView(facts.match_sides, played_matches)
    player_matches = LazyView(facts.player_matches, played_matches)
    spells = MaterializedView(
        resolution.membership_spells, _make_entity_reader("team_memberships")
    )
    resolve_side_teams = SharedView(
        resolution.resolve_side_teams, lineups, matches, teams, spells, _is_replay
    )
    resolved_sides = MaterializedView(
        resolution.with_resolved_teams, match_sides, resolve_side_teams
    )

    # Ratings
    foursomes = MaterializedView(ratings.foursomes, played_matches)
    rated_matches = EagerView(
        ratings.rate_matches, foursomes, _make_entity_reader("batches"), _RATING_RULES
    )
    rating_events = EagerView(ratings.rating_events, rated_matches)
    rating_history = SharedView(ratings.rating_history, rated_matches)
    standings = LazyView(
        ratings.player_standings, players, rating_history, as_of, _RATING_RULES
    )
    current_ratings = EagerView(ratings.current_ratings, standings)
    monthly_rating_snapshots = EagerView(
        ratings.monthly_snapshots, rating_history, as_of
    )
    player_pools = EagerView(ratings.player_pools, foursomes)
    player_activity = SharedView(
        ratings.player_activity, players, player_matches, as_of
    )
    rating_reliability = LazyView(ratings.rating_reliability, player_activity, as_of)

    # Features
    player_form_features = SharedView(
        player_features.form_features, players, player_matches, as_of
    )
    player_consistency = SharedView(
        player_features.consistency, players, player_matches, as_of
    )
    player_partner_context = SharedView(
        player_features.partner_context, players, player_matches, as_of
    )
    assessment_trends = SharedView(
        player_features.assessment_trends,
        players,
        _make_entity_reader("assessments"),
        as_of,
    )
    player_development = SharedView(
        player_features.development,
        assessment_trends,
        rating_history,
        _make_entity_reader("registrations"),
        as_of,
    )
    team_form_features = SharedView(
        team_features.form_features, teams, resolved_sides, as_of
    )
    team_form = MaterializedView(team_features.career_form, team_form_features, as_of)
    team_evidence = MaterializedView(
        team_features.evidence, teams, resolved_sides, as_of
    )
    partnership_continuity = EagerView(
        continuity.partnership_continuity, rated_matches, spells, matches
    )
    partnership_effectiveness = SharedView(
        team_features.partnership_effectiveness, resolved_sides, player_activity, as_of
    )
    player_data_confidence = MaterializedView(
        confidence.player_confidence,
        located_players,
        resolved_sides,
        _make_entity_reader("registrations"),
        assessment_trends,
        as_of,
        release_date,
    )
    team_data_confidence = SharedView(
        confidence.team_confidence,
        teams,
        resolved_sides,
        memberships,
        team_evidence,
        as_of,
        release_date,
    )

    # Predictions
    forecasts = LazyView(predictions.rating_forecasts, played_matches, _METHOD)
    split_forecasts = EagerView(
        predictions.split_by_time, forecasts, _make_entity_reader("batches"), _METHOD
    )
    baseline_predictions = LazyView(predictions.baseline_predictions, split_forecasts)
    match_training_set = SharedView(
        predictions.training_set, split_forecasts, team_form
    )
    model_metrics = LazyView(predictions.model_metrics, baseline_predictions)
    calibration_bands = LazyView(predictions.calibration_bands, baseline_predictions)
    rating_baseline_comparison = LazyView(
        predictions.compare_rating_sources, baseline_predictions, rated_matches
    )

    # Player scores
    match_measures = MaterializedView(
        player_scores.match_measures,
        player_form_features,
        player_consistency,
        rating_reliability,
        as_of,
    )
    player_percentiles = EagerView(
        player_scores.percentiles,
        located_players,
        standings,
        player_development,
        match_measures,
        as_of,
    )
    scored_players = MaterializedView(
        player_scores.scores, player_percentiles, player_data_confidence, as_of, _METHOD
    )
    player_risks = SharedView(
        player_scores.with_risks,
        scored_players,
        player_development,
        assessment_trends,
        as_of,
    )
    player_scorecards = LazyView(player_scores.scorecards, player_risks)
    national_rankings = EagerView(
        player_scores.national_rankings, scored_players, players, standings, as_of
    )

    # Team selection
    team_eligibility = SharedView(
        team_scores.eligibility,
        teams,
        memberships,
        team_evidence,
        located_players,
        rating_reliability,
        as_of,
    )
    team_signals = MaterializedView(
        team_scores.team_signals,
        team_eligibility,
        partnership_effectiveness,
        forecasts,
        team_evidence,
        team_data_confidence,
        resolve_side_teams,
        as_of,
    )
    placed_teams = SharedView(
        team_scores.place_among_peers, team_signals, scored_players, as_of, _METHOD
    )
    team_score_components = LazyView(team_scores.components, placed_teams, as_of)
    team_scorecards = LazyView(team_scores.scorecards, placed_teams, as_of, _METHOD)
    scorecard_risks = LazyView(risks.list_risks, player_risks, placed_teams)
    team_candidates = LazyView(selection.candidates, team_scorecards, as_of, _SEATS)
    team_recommendations = EagerView(
        selection.recommendations, team_scorecards, as_of, _SEATS
    )
    selection_sensitivity = EagerView(
        selection.sensitivity, placed_teams, as_of, _SEATS
    )
    recommendation_explanations = LazyView(
        selection.explanations,
        team_recommendations,
        placed_teams,
        selection_sensitivity,
        as_of,
    )

    def __init__(
        self,
        release: CleanRelease,
        cutoff: AsOf | None = None,
        config: ScoringConfig = ScoringConfig(),
        wanted: Iterable[LazyView] = (),
        sinks: Mapping[LazyView, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.release = release
        self.cutoff = cutoff
        self.method = config
        self.sinks = dict(sinks or {})
        self._readers: Counter[LazyView] = Counter()
        for product in (*wanted, *self.sinks):
            self._count_reader(product)

    def needs(self, product: LazyView) -> bool:
        """Return whether ``product`` is required to build the requested products."""
        return self._readers[product] > 0

    def get_all(self, *products: LazyView) -> list:
        """Build several products concurrently."""
        return map_concurrently(self.release.spark, self.get, products)

    @once
    def get(self, product: LazyView | Callable[[Analytics], object]):
        if not isinstance(product, LazyView):
            return product(self)
        result = product.build(*self.get_all(*product.inputs))
        if product in self.sinks:
            return self.sinks[product](result)
        should_materialize = isinstance(product, MaterializedView) or (
            isinstance(product, SharedView) and self._readers[product] != 1
        )
        return materialize(result, product.name) if should_materialize else result

    def _count_reader(self, product: LazyView) -> None:
        """Increment the consumer count of ``product`` and, recursively, of its inputs.

        A plain ``LazyView`` without a sink rereads its inputs for each consumer. All other products read theirs once.
        """
        self._readers[product] += 1
        if self._readers[product] == 1 or (
            type(product) is LazyView and product not in self.sinks
        ):
            for dependency in product.inputs:
                if isinstance(dependency, LazyView):
                    self._count_reader(dependency)
