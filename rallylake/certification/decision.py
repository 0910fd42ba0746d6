"""Aggregate rule results into pillar scores, a certification decision and a release gate."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.sources.scratch import create_literal_df

# Weight of each pillar in the total score of 100.
PILLAR_WEIGHTS = {
    "INVENTORY": 10.0,
    "STRUCTURE": 20.0,
    "POPULATION": 15.0,
    "TEAMS": 15.0,
    "COMPETITION": 15.0,
    "RATINGS": 10.0,
    "PATHWAY": 10.0,
    "REGRESSION": 5.0,
}
WARNING_CREDIT = 0.75

# Recommended remediation for findings in each pillar.
REMEDIATION_ACTIONS = {
    "INVENTORY": "Ask the sender for a complete delivery with a manifest",
    "STRUCTURE": "Have the sender mend the named rows, or review their quarantine after conforming",
    "POPULATION": "Check that the export holds all players, regions and statuses",
    "TEAMS": "Check that the export holds all teams and memberships",
    "COMPETITION": "Check that the export holds the whole match history",
    "RATINGS": "Ask the sender for the missing ratings and confidences",
    "PATHWAY": "Do not rely on the affected rankings or selections",
    "REGRESSION": "Supply the missing snapshot, or have the sender explain the drift",
}
EXECUTION_FAILED = "EXECUTION_FAILED"


class RuleResult(NamedTuple):
    """The result of evaluating one certification rule.

    ``status`` is PASS, WARN, FAIL, or ERROR if the rule failed to execute. Only a ``blocking`` failure rejects the
    release. ``affected`` is the number of violating rows, columns or files, where applicable, and ``samples`` lists
    examples.
    """

    rule: str
    pillar: str
    status: str
    detail: str = ""
    blocking: bool = True
    affected: int | None = None
    samples: str = ""


RULE_RESULT_SCHEMA = "rule string, pillar string, status string, detail string, blocking boolean, affected bigint, samples string"


def score_pillars(results_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per pillar with its score and the release's total score, decision and gate status.

    The gate is closed if any rule errored or the release is rejected. With ``strict``, warnings also close it.
    """
    weights_df = create_literal_df(
        results_df.sparkSession, PILLAR_WEIGHTS.items(), "pillar string, weight double"
    )
    status_counts_df = results_df.groupBy("pillar").agg(
        F.expr("int(count_if(status = 'PASS')) AS passed"),
        F.expr("int(count_if(status = 'WARN')) AS warned"),
        F.expr("int(count_if(status = 'FAIL')) AS failed"),
        F.expr("int(count_if(status = 'ERROR')) AS errored"),
        F.expr("any(status = 'FAIL' AND blocking) AS blocked"),
    )
    score = F.expr(
        f"weight * (passed + {WARNING_CREDIT}D * warned) / (passed + warned + failed + errored)"
    )
    summary_df = (
        weights_df.join(status_counts_df, "pillar")
        .withColumn("score", score)
        .selectExpr(
            "collect_list(struct(pillar, weight, passed, warned, failed, errored, score)) AS pillars",
            "sum(score) AS total_score",
            f"""CASE
            WHEN sum(errored) > 0 THEN '{EXECUTION_FAILED}'
            WHEN any(blocked) THEN 'REJECTED'
            WHEN sum(warned + failed) > 0 THEN 'CERTIFIED_WITH_WARNINGS'
            ELSE 'CERTIFIED'
        END AS decision""",
        )
    )
    gate_condition = (
        "decision = 'CERTIFIED'" if strict else "decision LIKE 'CERTIFIED%'"
    )
    return summary_df.selectExpr(
        "inline(pillars)", "total_score", "decision", f"{gate_condition} AS gate_open"
    )


def build_findings(results_df: DataFrame) -> DataFrame:
    """Return a finding for each rule that did not pass. Ids are deterministic, so they can be tracked across runs."""
    action_cases = " ".join(
        f"WHEN '{pillar}' THEN '{action}'"
        for pillar, action in REMEDIATION_ACTIONS.items()
    )
    return results_df.filter("status <> 'PASS'").selectExpr(
        "left(sha2(concat_ws('|', pillar, rule, status), 256), 16) AS finding_id",
        "*",
        "CASE WHEN status = 'ERROR' THEN 'CRITICAL' WHEN status = 'FAIL' AND blocking THEN 'ERROR' ELSE 'WARNING' END "
        "AS severity",
        f"if(status = 'ERROR', 'Run the certification again', CASE pillar {action_cases} END) AS recommended_action",
    )
