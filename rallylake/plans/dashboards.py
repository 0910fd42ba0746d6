"""Dashboard views that expose the latest successful gold run to team selectors.

The views are defined in SQL so they can be persisted in the catalog. In a query, a ``{name}`` placeholder resolves to
a previously defined view, a gold product as published by that run, or a shared subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rallylake.functions.reading import quoted
from rallylake.gold.as_of import CAREER_WINDOW, RECENT_WINDOW
from rallylake.gold.player_scores import TOP_PLAYER_COUNT
from rallylake.gold.products import PUBLISHABLE_PRODUCTS, METADATA_COLUMNS
from rallylake.plans.gold import GOLD_JOB
from rallylake.plans.ledger import require_successful_run
from rallylake.plans.runs import QUALITY_RESULTS
from rallylake.silver.entities import PLAYERS
from rallylake.sources.lake import Lake
from rallylake.sources.metastore import Namespace

_SHARED_QUERIES = {
    # Coalescing the join key forces a separate shuffle, without which a skewed player partition could not be split.
    "ranked_players": """
        SELECT coalesce(player_id, 0) AS player_id, name, player_rank AS national_rank, reliability
        FROM {players}
        LEFT JOIN (SELECT * FROM {national_rankings} WHERE ranking_group = 'OVERALL_CURRENT') USING (player_id)
        LEFT JOIN {rating_reliability} USING (player_id)
    """,
    "lineups": """
        SELECT team_id, player_one, player_two,
            concat_ws(' / ', coalesce(one.name, string(player_one)), coalesce(two.name, string(player_two)))
                AS player_names,
            one.national_rank AS player_one_rank, two.national_rank AS player_two_rank,
            least(one.reliability, two.reliability) AS lowest_reliability
        FROM {team_eligibility}
        LEFT JOIN {ranked_players} one ON one.player_id = player_one
        LEFT JOIN {ranked_players} two ON two.player_id = player_two
    """,
    "team_careers": f"""
        SELECT * EXCEPT (evidence_window) FROM {{team_form_features}} WHERE evidence_window = '{CAREER_WINDOW}'
    """,
}

VIEWS = {
    "selection_overview": (
        "Every recommended team with its seat, its players and their ranks, its strengths and its risks",
        """
        SELECT team_id, country, category, status, team_rank, final_score, player_names, player_one_rank,
            player_two_rank, confidence_band, strengths, key_risks
        FROM {team_recommendations}
        LEFT JOIN {lineups} USING (team_id)
        LEFT JOIN (SELECT team_id, confidence_band FROM {recommendation_explanations}) USING (team_id)
        LEFT JOIN (SELECT team_id, strengths, top_risks AS key_risks FROM {team_scorecards}) USING (team_id)
        """,
    ),
    "recommendation_confidence": (
        "How much evidence each recommendation rests on, and how many of the pair's sides no team got credit for",
        """
        WITH unresolved AS (
            SELECT player_one, player_two, count(*) AS sides
            FROM {match_sides}
            SEMI JOIN (SELECT side_id FROM {resolve_side_teams} WHERE resolved_team_id IS NULL) USING (side_id)
            GROUP BY player_one, player_two
        )
        SELECT team_id, stability, match_count, lowest_reliability, coalesce(sides, 0) AS unresolved_sides
        FROM {recommendation_explanations}
        LEFT JOIN {lineups} USING (team_id)
        LEFT JOIN {team_careers} USING (team_id)
        LEFT JOIN unresolved USING (player_one, player_two)
        """,
    ),
    "player_profiles": (
        "Every player with both ratings, national rank, scores, volume, form, and trust in the data",
        f"""
        SELECT *
        FROM {{ranked_players}}
        LEFT JOIN (SELECT player_id, rating, source_rating, match_count FROM {{current_ratings}}) USING (player_id)
        LEFT JOIN (SELECT * EXCEPT (confidence) FROM {{player_scorecards}}) USING (player_id)
        LEFT JOIN (
            SELECT player_id, max(win_rate) FILTER (WHERE evidence_window = '{CAREER_WINDOW}') AS win_rate,
                max(match_count) FILTER (WHERE evidence_window = '{RECENT_WINDOW}') AS recent_match_count,
                max(win_rate) FILTER (WHERE evidence_window = '{RECENT_WINDOW}') AS recent_win_rate,
                max(above_expectation) FILTER (WHERE evidence_window = '{CAREER_WINDOW}') AS above_expectation
            FROM {{player_form_features}}
            GROUP BY player_id
        ) USING (player_id)
        LEFT JOIN (
            SELECT player_id, score AS confidence, band AS confidence_band, limitations FROM {{player_data_confidence}}
        ) USING (player_id)
        """,
    ),
    "team_profiles": (
        "Every living team with its players, performance, continuity, consistency, components and sensitivity",
        """
        SELECT *
        FROM {team_scorecards}
        LEFT JOIN {lineups} USING (team_id)
        LEFT JOIN {team_careers} USING (team_id)
        LEFT JOIN (SELECT team_id, synergy, idle_days FROM {partnership_effectiveness}) USING (team_id)
        LEFT JOIN (SELECT * EXCEPT (confidence) FROM {team_score_components}) USING (team_id)
        LEFT JOIN (
            SELECT team_id, min(scenario_rank) AS best_scenario_rank, max(scenario_rank) AS worst_scenario_rank,
                max(stability) AS stability
            FROM {selection_sensitivity}
            GROUP BY team_id
        ) USING (team_id)
        """,
    ),
    "top_players": (
        "The best of each country",
        f"SELECT * FROM {{player_profiles}} WHERE national_rank <= {TOP_PLAYER_COUNT}",
    ),
    "development_candidates": (
        "Players on the rise",
        "SELECT * FROM {player_profiles} WHERE development_candidate",
    ),
    "primary_teams": (
        "The first choices",
        "SELECT * FROM {selection_overview} WHERE status = 'PRIMARY'",
    ),
    "alternate_teams": (
        "The reserves",
        "SELECT * FROM {selection_overview} WHERE status = 'ALTERNATE'",
    ),
    "model_performance": (
        "How well the delivered ratings predict matches",
        "SELECT * FROM {model_metrics}",
    ),
    "quality_results": (
        "What the gold run, and the silver run under it, found",
        "SELECT * FROM {findings}",
    ),
}


def publish_selection_dashboards(lake: Lake, database: str | None = None) -> DataFrame:
    """Publish all views to the catalog and return the selection overview joined with its confidence metrics."""
    view_names = Dashboards(lake).publish(Namespace(lake, database))
    overview_df = lake.spark.table(view_names["selection_overview"])
    return overview_df.join(
        lake.spark.table(view_names["recommendation_confidence"]), "team_id"
    )


class Dashboards:
    """Dashboard views pinned to the table versions of one successful run, unaffected by later or failed runs."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.run = require_successful_run(lake, GOLD_JOB)
        self._published: dict[str, str] = {}

    def publish(self, namespace: Namespace) -> dict[str, str]:
        """Create or replace all views in the catalog and return their fully qualified names."""
        for name, (comment, query) in VIEWS.items():
            resolved_query = query.format_map(self)
            self._published[name] = namespace.replace_view(
                name, resolved_query, comment, run_id=self.run.run_id
            )
        return dict(self._published)

    def __getitem__(self, name: str) -> str:
        """Resolve a ``{name}`` placeholder to a view name or subquery."""
        if name in VIEWS:
            return self._published[name]
        if name in _SHARED_QUERIES:
            return f"({_SHARED_QUERIES[name].format_map(self)})"
        if name == "findings":
            return f"({self.lake.log(QUALITY_RESULTS).query(self.run.run_id, self.run.upstream_run_id)})"
        if name == "players":
            return self._stored(PLAYERS.silver_table, self.run.upstream_run_id)
        return self._stored(PUBLISHABLE_PRODUCTS[name].table, self.run.run_id)

    def _stored(self, table: str, run_id: str) -> str:
        version = self.lake.version(table, run_id)
        columns = (
            quoted(name)
            for name in StructType.fromJson(version.schema).names
            if name not in METADATA_COLUMNS
        )
        (path,) = self.lake.paths(version)
        return f"(SELECT {', '.join(columns)} FROM parquet.{quoted(path)})"
