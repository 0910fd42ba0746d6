"""Test the sport rule checks on a small synthetic dataset."""

from rallylake.silver.queries import sport_rule_checks
from tests.releases import write_release


def test_each_rule_reports_violating_rows(spark, lake, tmp_path):
    def make_player(
        player_id, gender, country_code=None, region_id=None, status="active"
    ):
        return dict(
            player_id=player_id,
            gender=gender,
            country_code=country_code,
            home_region_id=region_id,
            player_status=status,
        )

    def make_match(match_id, match_format, winning_team_id=1, match_date=None):
        return dict(
            id=match_id,
            match_format=match_format,
            winning_team_id=winning_team_id,
            match_date=match_date,
        )

    rosters = {1: (1, 2), 2: (1, 3), 3: (1, 2), 4: (4, 9), 5: (1, 2, 3), 6: (1, 2)}
    tables = {
        "regions": [(1, "North", None, "CA")],
        "monthly_batches": [(1, "2024-06")],
        "player_master": [
            make_player(1, "M", "US"),
            make_player(2, "F"),
            make_player(3, "M", None, 1, "no"),
            make_player(4, None),
        ],
        "player_registrations": [
            (1, 1, 1, "2024-03"),
            (2, 1, 1, "2024-05"),
            (3, 2, 1, "2024-04"),
            (4, 3, 1, "soon"),
        ],
        "teams": [
            (team_id, None, division, "dormant" if team_id == 6 else "active", "USA")
            for team_id, division in enumerate(
                ["mixed", "mixed", "mens", "womens", "mens", "mens"], start=1
            )
        ],
        "team_memberships": [
            (10 * team_id + player_id, team_id, player_id)
            for team_id in rosters
            for player_id in rosters[team_id]
        ],
        "match_records": [
            make_match(1, "best_of_3", match_date="2024-03-01"),
            make_match(2, "single_game"),
            make_match(3, "best_of_5"),
            make_match(4, "best_of_3", winning_team_id=None),
            make_match(5, "timed"),
        ],
        "match_teams": [(1, 1)],
        "match_team_players": [(1, 1, 1), (2, 1, 2), (3, 1, 3)],
        "match_games": [
            (1, 1, 1, 11, 9, 1, 11, 2),
            (2, 1, 2, 13, 11, 1, 11, 2),
            (3, 2, 1, 11, 10, 1, 11, 2),
            (4, 2, 2, 5, 12, 2, 11, 2),
            (5, 5, 1, 3, 2, 1, None, 2),
        ],
    }
    report_df = sport_rule_checks(
        spark, write_release(tmp_path / "delivery", tables), lake
    )
    assert {row.rule: tuple(row[1:]) for row in report_df.collect()} == {
        "early_play": (2, 1, 50, "2"),
        "team_country": (4, 1, 25, "2"),
        "team_division": (4, 2, 50, "2,3"),
        "member_status": (4, 2, 50, "2,4"),
        "game_ending": (4, 2, 50, "3,4"),
        "series_ending": (3, 2, 200 / 3, "2,3"),
    }
    assert lake.read_log("cross_checks").count() == 6
