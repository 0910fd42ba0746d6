import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rallylake.certification import decision, fitness, snapshots, structure
from rallylake.certification.decision import RuleResult
from rallylake.certification.queries import release_drift, schema_contract_check
from rallylake.certification.rules import Baselines
from rallylake.certification.thresholds import Thresholds
from rallylake.plans.certify import FINDINGS, certify
from rallylake.plans.drill import simulate_check_crash
from rallylake.plans.ledger import LEDGER_TABLE
from rallylake.plans.queries import certification_findings
from rallylake.sources.catalog import TEAMS
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import create_literal_df
from tests.releases import generate_valid_release, write_release
from tests.support import collect_records, run_reference_sql


def read_rule_statuses(lake):
    return dict(lake.read_log("certification_rules").select("rule", "status").collect())


def test_dirty_release_is_scored_and_rejected(lake, small_dir, tmp_path):
    pillars = {row["pillar"]: row for row in collect_records(certify(lake, small_dir))}

    checks = ("primary_key_check", "foreign_key_check", "match_structure_check")
    structure_failures = sum(
        row["status"] == "FAIL"
        for name in checks
        for row in run_reference_sql(small_dir, name)
    )
    pathway_failures = sum(
        row["status"] == "FAIL"
        for row in run_reference_sql(small_dir, "pathway_readiness_check")
    ) + (structure_failures > 53 / 4)
    counts = {
        name: (row["passed"], row["warned"], row["failed"])
        for name, row in pillars.items()
    }
    assert counts.pop("INVENTORY") == (6, 1, 0) and counts.pop("REGRESSION") == (
        0,
        4,
        0,
    )
    assert counts.pop("STRUCTURE") == (
        53 - structure_failures,
        0,
        structure_failures,
    ) and counts.pop("PATHWAY") == (7 - pathway_failures, 0, pathway_failures)
    for name, (passed, warned, failed) in counts.items():
        statuses = [
            row["status"]
            for row in run_reference_sql(small_dir, "population_fitness_check")
            if row["pillar"] == name
        ]
        assert (passed, warned, failed) == (
            statuses.count("PASS"),
            0,
            statuses.count("FAIL"),
        )
    assert pillars["INVENTORY"]["score"] == pytest.approx(10 * 6.75 / 7)
    assert pillars["TEAMS"]["total_score"] == pytest.approx(
        sum(row["score"] for row in pillars.values())
    )
    assert {(row["decision"], row["gate_open"]) for row in pillars.values()} == {
        ("REJECTED", False)
    }

    (report_path,) = tmp_path.glob("lake/spring/certification/*/findings/*.csv")
    findings = list(csv.DictReader(report_path.read_text().splitlines()))
    expected_finding_count = sum(
        row["warned"] + row["failed"] for row in pillars.values()
    )
    assert len({row["finding_id"] for row in findings}) == expected_finding_count


def test_valid_release_matches_manifest_and_snapshots(spark, lake, tmp_path):
    release_dir = write_release(
        tmp_path / "delivery",
        generate_valid_release(seed=4, players=2 * Thresholds().min_ranked_players),
    )
    Path(release_dir, "manifest.json").write_text(
        json.dumps({"file_row_counts": {"teams.parquet": 60}})
    )
    snapshot_path = str(tmp_path / "snapshot")
    snapshots.write_snapshot(RawRelease.from_folder(spark, release_dir), snapshot_path)

    result = certify(
        lake, release_dir, Baselines(snapshot_path, snapshot_path, [snapshot_path])
    ).first()

    statuses = read_rule_statuses(lake)
    assert [rule for rule, status in statuses.items() if status != "PASS"] == [
        "quality_signal"
    ]
    assert {
        "manifest",
        "source:rows",
        "prior_release:candidate_teams",
        "peer_schemas",
    } <= set(statuses)
    assert {
        row.status for row in release_drift(spark, release_dir, snapshot_path).collect()
    } == {"PASS"}
    assert (result.decision, result.gate_open) == ("CERTIFIED_WITH_WARNINGS", True)


def test_missing_source_does_not_block_other_rules(lake, tmp_path):
    release_dir = Path(
        write_release(tmp_path / "delivery", generate_valid_release(seed=4))
    )
    (release_dir / "match_games.parquet").rename(release_dir / "games.parquet")
    (release_dir / "manifest.json").write_text("made up for the test: this is not JSON")

    pillars = collect_records(certify(lake, str(release_dir)))

    statuses = read_rule_statuses(lake)
    assert len(pillars) == 8 and pillars[0]["decision"] == "REJECTED"
    assert [
        statuses[rule] for rule in ("sources_present", "manifest", "match_structure")
    ] == ["FAIL"] * 3
    assert [statuses[rule] for rule in ("primary_key:teams", "active_rate")] == [
        "PASS",
        "PASS",
    ]


def test_crashed_check_fails_run_without_affecting_other_results(
    spark, lake, small_dir
):
    rows = {
        (row.attempt, row.pillar): row
        for row in simulate_check_crash(lake, small_dir).collect()
    }

    assert len(rows) == 16 and {(row.attempt, *row[-3:]) for row in rows.values()} == {
        (1, "EXECUTION_FAILED", "FAILED", False),
        (2, "REJECTED", "SUCCEEDED", False),
    }
    assert {key: row.errored for key, row in rows.items() if row.errored} == {
        (1, "STRUCTURE"): 11,
        (1, "PATHWAY"): 1,
    }
    fk_failures = sum(
        row["status"] == "FAIL"
        for row in run_reference_sql(small_dir, "foreign_key_check")
    )
    assert rows[1, "STRUCTURE"].failed == rows[2, "STRUCTURE"].failed - fk_failures
    assert rows[1, "TEAMS"][2:6] == rows[2, "TEAMS"][2:6]
    assert (
        "Stopped by the drill"
        in lake.read(LEDGER_TABLE).filter("status = 'FAILED'").first().error
    )

    findings = {
        row["rule"]: row
        for row in collect_records(certification_findings(spark, small_dir))
    }
    logged_findings_df = (
        lake.read_log(FINDINGS).filter("status <> 'ERROR'").select("rule", "finding_id")
    )
    assert {rule: row["finding_id"] for rule, row in findings.items()} == dict(
        logged_findings_df.collect()
    )
    pk_result = next(
        row
        for row in run_reference_sql(small_dir, "primary_key_check")
        if row["source_table"] == "match_games"
    )
    finding = findings["primary_key:match_games"]
    assert (finding["severity"], finding["samples"]) == (
        "ERROR",
        pk_result["sample_keys"],
    )
    assert (
        finding["affected"] == pk_result["null_key_rows"] + pk_result["duplicate_rows"]
    )
    assert findings["manifest"]["severity"] == "WARNING" and all(
        row["recommended_action"] for row in findings.values()
    )


@pytest.mark.parametrize(
    ("status", "blocking", "strict", "outcome"),
    [
        ("PASS", True, True, ("CERTIFIED", True)),
        ("WARN", True, False, ("CERTIFIED_WITH_WARNINGS", True)),
        ("FAIL", False, True, ("CERTIFIED_WITH_WARNINGS", False)),
        ("FAIL", True, False, ("REJECTED", False)),
    ],
)
def test_decision_and_quality_gate(spark, status, blocking, strict, outcome):
    results = [
        RuleResult("a", "TEAMS", "PASS"),
        RuleResult("b", "RATINGS", status, blocking=blocking),
    ]
    scores_df = decision.score_pillars(
        create_literal_df(spark, results, decision.RULE_RESULT_SCHEMA), strict
    )
    assert scores_df.select("decision", "gate_open").collect() == [outcome] * 2


def test_missing_cohorts_fail_only_if_every_cohort_is_required(spark, tmp_path):
    without_womens_teams = RawRelease.from_folder(
        spark, write_release(tmp_path, generate_valid_release(seed=4))
    )
    for required, expected in ((False, (0, "PASS")), (True, (2, "FAIL"))):
        results_df = fitness.check_pathway(
            without_womens_teams, Thresholds(require_every_cohort=required)
        )
        assert results_df.filter("rule = 'tournament'").select(
            "observed", "status"
        ).collect() == [expected]


def test_schema_check_allows_compatible_changes_but_rejects_missing_or_mistyped_columns(
    spark,
):
    teams_df = (
        spark.createDataFrame([], TEAMS.ddl)
        .drop("team_type")
        .withColumns(
            {
                "id": F.lit(1),
                "formation_date": F.current_date(),
                "team_status": F.lit(True),
                "extra": F.lit(0),
            }
        )
    )
    results_df = structure.check_schemas(
        RawRelease(spark, lambda name: teams_df), [TEAMS]
    )
    assert sorted(results_df.select("rule", "affected", "status").collect()) == [
        ("COLUMN_TYPES", 1, "FAIL"),
        ("REQUIRED_COLUMNS", 1, "FAIL"),
    ]


def test_schema_check_logs_columns_and_reports_hash_mismatches(
    spark, lake, small_dir, tmp_path, caplog
):
    peer_path = tmp_path / "peer.json"
    peer_path.write_text(
        json.dumps({"source_table": "teams", "schema_hash": "another"})
    )

    results = collect_records(
        schema_contract_check(spark, small_dir, lake, [str(peer_path)])
    )

    row_counts = {
        row["source_table"]: row["row_count"]
        for row in run_reference_sql(small_dir, "primary_key_check")
    }
    assert len(results) == 24 and {row["status"] for row in results} == {"PASS"}
    assert {row["source_table"]: row["row_count"] for row in results} == row_counts
    logged_columns = (
        lake.read_log("schemas")
        .filter("table_name = 'teams'")
        .orderBy("position")
        .collect()
    )
    assert [row.column_name for row in logged_columns] == TEAMS.columns
    assert "schema of teams differs" in caplog.text


def test_mean_rating_averages_over_statuses_or_players(spark, tmp_path):
    ratings = [
        ("ACTIVE", "1000"),
        ("active", "1000"),
        (None, "1600"),
        ("RETIRED", "unrated"),
    ]
    players = [
        {"player_status": status, "rating": rating} for status, rating in ratings
    ]
    release = RawRelease.from_folder(
        spark, write_release(tmp_path, {"player_master": players})
    )
    for over_players, expected in ((False, 1300), (True, 1200)):
        assert (
            dict(snapshots.compute_release_metrics(release, over_players).collect())[
                "mean_rating"
            ]
            == expected
        )


def test_drift_thresholds_depend_on_metric_type(spark):
    # Each case is (current amount, prior amount, expected status). An ellipsis marks a missing metric.
    cases = {
        "rows:teams": (101.0, 100.0, "PASS"),
        "rows:regions": (98.0, 100.0, "FAIL"),
        "status:ACTIVE": (0.75, 0.7, "PASS"),
        "status:RETIRED": (..., 0.06, "FAIL"),
        "status:NEW:ONE": (0.01, ..., "PASS"),
        "active_rate": (0.4, 0.7, "FAIL"),
        "mean_rating": (None, 1500.0, "WARN"),
        "candidate_teams": (5.0, 0.0, "WARN"),
    }
    metric_rows = (
        [(name, case[index]) for name, case in cases.items() if case[index] is not ...]
        for index in (0, 1)
    )
    current_df, prior_df = (
        create_literal_df(spark, rows, "metric string, amount double")
        for rows in metric_rows
    )
    statuses = dict(
        snapshots.measure_drift(current_df, prior_df)
        .select("metric", "status")
        .collect()
    )
    assert statuses == {name: case[2] for name, case in cases.items()}
    assert snapshots.measure_drift(current_df, None).select(
        "status"
    ).distinct().collect() == [("WARN",)]
