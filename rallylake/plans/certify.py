"""Certify a raw release before downstream use."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from rallylake.certification import decision, rules, snapshots
from rallylake.certification.rules import Baselines
from rallylake.certification.thresholds import Thresholds
from rallylake.concurrency import run_concurrently
from rallylake.errors import CheckCrashedError
from rallylake.plans.runs import Run
from rallylake.sources.inventory import take_inventory
from rallylake.sources.lake import Lake
from rallylake.sources.logs import LogSpec
from rallylake.sources.scratch import scratch_scope, create_literal_df

CERTIFY_JOB = "certify"
RULE_RESULTS = LogSpec(
    "certification_rules",
    decision.RULE_RESULT_SCHEMA,
    required=("rule", "pillar", "status"),
)
FINDINGS = LogSpec(
    "certification_findings",
    f"finding_id string, {decision.RULE_RESULT_SCHEMA}, severity string, recommended_action string",
    required=("finding_id", *RULE_RESULTS.required, "severity"),
)
SCORES = LogSpec(
    "certification_scores",
    "pillar string, weight double, passed int, warned int, failed int, errored int, score double, "
    "total_score double, decision string, gate_open boolean",
    required=("pillar", "decision", "gate_open"),
)


def certify(
    lake: Lake,
    source_dir: str,
    baselines: Baselines = Baselines(),
    thresholds: Thresholds = Thresholds(),
    strict: bool = False,
    checks: Mapping[str, Callable[..., DataFrame]] = rules.STRUCTURE_CHECKS,
) -> DataFrame:
    """Run every rule, store the results, and return the pillar scores with the decision and quality gate status.

    Rule results, findings, metrics and scores go to the lake's logs. The JSON snapshot and a CSV of the findings go to
    ``certification/<run id>``. Rejecting a release does not fail the run, so callers must check ``gate_open``. If a
    check crashes, the other rules still finish and their results are stored with ``gate_open`` set to false before
    ``CheckCrashedError`` is raised.
    """
    spark = lake.spark
    with Run(lake, CERTIFY_JOB) as run, scratch_scope(spark):
        artifacts_dir = f"certification/{run.lineage.run_id}"
        snapshot_path = lake.folder.child(f"{artifacts_dir}/snapshot")
        run.details.update(source_dir=source_dir, snapshot=snapshot_path)

        inventory = take_inventory(spark, source_dir)
        result_groups = run_concurrently(
            spark,
            lambda: rules.evaluate_inventory_rules(lake.release, inventory),
            lambda: rules.evaluate_content_rules(inventory, thresholds, checks),
            lambda: rules.evaluate_regression_rules(
                inventory.raw, snapshot_path, baselines, thresholds
            ),
        )
        results_df = create_literal_df(
            spark,
            (result for group in result_groups for result in group),
            decision.RULE_RESULT_SCHEMA,
        )
        findings_df = decision.build_findings(results_df)

        write_tasks = [
            lambda: run.log(SCORES, decision.score_pillars(results_df, strict)),
            lambda: run.log(RULE_RESULTS, results_df),
            lambda: run.log(FINDINGS, findings_df),
            lambda: _write_csv(
                findings_df, lake.folder.child(f"{artifacts_dir}/findings")
            ),
        ]
        if lake.folder.names(f"{artifacts_dir}/snapshot"):
            metrics_df = snapshots.get_snapshot_metrics(
                snapshots.read_snapshot(spark, snapshot_path)
            )
            write_tasks.append(lambda: run.log(snapshots.RELEASE_METRICS, metrics_df))
        scores_df = run_concurrently(spark, *write_tasks)[0]
        run.details.update(
            scores_df.select("decision", "total_score", "gate_open").first().asDict()
        )
        if errors := sorted(
            {
                result.detail
                for group in result_groups
                for result in group
                if result.status == "ERROR"
            }
        ):
            raise CheckCrashedError(
                f"Some rules could not be executed: {'; '.join(errors)}"
            )
        return scores_df.drop("errored")


def _write_csv(findings_df: DataFrame, path: str) -> None:
    """Write findings to a single CSV file for readability. It stays small, with at most one finding per rule."""
    findings_df.coalesce(1).sortWithinPartitions("status", "pillar", "rule").write.csv(
        path, header=True, escape='"'
    )
