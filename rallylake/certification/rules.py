"""Run the certification checks and convert their output to one ``RuleResult`` per rule."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.certification import fitness, snapshots, structure
from rallylake.certification.decision import RuleResult
from rallylake.certification.thresholds import Thresholds
from rallylake.concurrency import run_concurrently
from rallylake.sources.catalog import FOREIGN_KEYS, SOURCES
from rallylake.sources.inventory import Inventory, is_delivery_fault, read_manifest
from rallylake.sources.lake import is_valid_release_name
from rallylake.sources.release import RawRelease

log = logging.getLogger(__name__)

ADVISORY_RULES = (
    "confidence_coverage",
    "quality_signal",
    "prior_release:active_rate",
    "prior_release:ratings",
)

STRUCTURE_CHECKS: Mapping[str, Callable[..., DataFrame]] = {
    "schema": structure.check_schemas,
    "primary_key": structure.check_primary_keys,
    "foreign_key": partial(structure.check_foreign_keys, samples=True),
    "match_structure": structure.check_match_structure,
}

# Check output columns that hold violation counts.
_AFFECTED_COUNT_COLUMNS = ("affected", "null_key_rows", "duplicate_rows", "orphan_rows")


@dataclass(frozen=True)
class Baselines:
    """Baseline snapshot paths: the sender's own metrics, the prior release, and peer releases of other sizes."""

    source: str | None = None
    prior: str | None = None
    peers: Sequence[str] = ()


def evaluate_inventory_rules(release: str, inventory: Inventory) -> list[RuleResult]:
    """Check that the delivery is complete and matches its manifest."""
    violations_by_rule = {
        "release_name": [] if is_valid_release_name(release) else [release],
        "folder_exists": [] if inventory.folder.exists() else [inventory.folder.path],
        "sources_present": inventory.missing,
        "sources_single": inventory.delivered_twice,
        "sources_readable": inventory.unreadable,
        "sources_not_empty": inventory.empty,
    }
    results = [
        _result_from_violations(rule, "INVENTORY", names)
        for rule, names in violations_by_rule.items()
    ]
    return results + _evaluate_with_error_handling(
        "manifest", ["INVENTORY"], lambda: [_evaluate_manifest_rule(inventory)]
    )


def evaluate_content_rules(
    inventory: Inventory,
    thresholds: Thresholds,
    checks: Mapping[str, Callable[..., DataFrame]] = STRUCTURE_CHECKS,
) -> list[RuleResult]:
    """Evaluate the structure, fitness and pathway rules. Per-table checks skip unreadable sources."""
    raw = inventory.raw
    readable_layouts = [
        layout
        for layout in SOURCES
        if inventory.row_counts.get(layout.file_name) is not None
    ]
    layouts = readable_layouts or SOURCES
    foreign_keys = [
        fk
        for fk in FOREIGN_KEYS
        if fk[0] in readable_layouts and fk[2] in readable_layouts
    ] or FOREIGN_KEYS
    rule_suffixes = {
        "schema": [
            f"{layout.name}:{rule}"
            for layout in layouts
            for rule in structure.SCHEMA_RULES
        ],
        "primary_key": [layout.name for layout in layouts],
        "foreign_key": [f"{child.name}:{column}" for child, column, _ in foreign_keys],
        "match_structure": structure.MATCH_RULES,
    }

    def make_structure_task(
        name: str, id_columns: Sequence[str], *args: Sequence
    ) -> Callable[[], list[RuleResult]]:
        def evaluate() -> list[RuleResult]:
            rule = F.concat_ws(":", F.lit(name), *id_columns)
            return _collect_rule_results(
                checks[name](raw, *args).withColumns(
                    {"rule": rule, "pillar": F.lit("STRUCTURE")}
                )
            )

        return lambda: _evaluate_with_error_handling(
            name, ["STRUCTURE"], evaluate, rule_suffixes[name]
        )

    fitness_pillars = ["POPULATION", "TEAMS", "COMPETITION", "RATINGS"]
    result_groups = run_concurrently(
        raw.spark,
        make_structure_task("schema", ["source_table", "rule"], layouts),
        make_structure_task("primary_key", ["source_table"], layouts),
        make_structure_task(
            "foreign_key", ["child_table", "child_column"], foreign_keys
        ),
        make_structure_task("match_structure", ["rule"]),
        lambda: _evaluate_with_error_handling(
            "fitness",
            fitness_pillars,
            lambda: _collect_rule_results(fitness.check_population(raw, thresholds)),
        ),
        lambda: _evaluate_with_error_handling(
            "pathway",
            ["PATHWAY"],
            lambda: _collect_rule_results(fitness.check_pathway(raw, thresholds)),
        ),
    )
    results = [result for group in result_groups for result in group]
    return [*results, _evaluate_quality_signal(results, thresholds)]


def evaluate_regression_rules(
    raw: RawRelease, snapshot_path: str, baselines: Baselines, thresholds: Thresholds
) -> list[RuleResult]:
    """Write the release's snapshot and compare it with the baselines. A missing baseline only produces a warning."""

    def check_drift(
        name: str, snapshot_df: DataFrame, baseline_path: str, kinds: Sequence[str]
    ) -> list[RuleResult]:
        drift_df = snapshots.measure_drift(
            snapshot_df, snapshots.read_snapshot(raw.spark, baseline_path), thresholds
        )
        kind = F.substring_index("metric", ":", 1)
        return _summarize_regressions_by_kind(
            name, drift_df.withColumn("kind", kind).filter(kind.isin(*kinds))
        )

    def check_turnover(
        name: str, snapshot_df: DataFrame, baseline_path: str
    ) -> list[RuleResult]:
        turnover_df = snapshots.measure_turnover(
            snapshot_df, snapshots.read_snapshot(raw.spark, baseline_path), thresholds
        )
        unpivot_sql = "stack(2, 'lost_keys', key_status, lost_rate, 'ratings', rating_status, largest_shift)"
        failed_tables_sql = "array_join(sort_array(collect_list(source_table) FILTER (WHERE status = 'FAIL')), ',')"
        per_source_df = turnover_df.selectExpr(
            "source_table", f"{unpivot_sql} AS (kind, status, drift)"
        )
        return _summarize_regressions_by_kind(
            name, per_source_df, f"{failed_tables_sql} AS sample_keys"
        )

    def evaluate() -> list[RuleResult]:
        snapshot_df = snapshots.write_snapshot(raw, snapshot_path)
        if baselines.source:
            results = check_drift(
                "source",
                snapshot_df,
                baselines.source,
                ("rows", "status", "mean_rating"),
            )
        else:
            results = [
                _missing_input_warning(
                    f"source:{kind}", "REGRESSION", "source snapshot"
                )
                for kind in ("rows", "status")
            ]
        if baselines.prior:
            results += check_drift(
                "prior_release",
                snapshot_df,
                baselines.prior,
                ("active_rate", "candidate_teams"),
            )
            results += check_turnover("prior_release", snapshot_df, baselines.prior)
        else:
            results.append(
                _missing_input_warning(
                    "prior_release", "REGRESSION", "snapshot of the prior release"
                )
            )
        if baselines.peers:
            mismatches_df = snapshots.find_schema_mismatches(
                snapshot_df, snapshots.read_snapshot(raw.spark, *baselines.peers)
            )
            mismatched_tables = sorted(
                row.source_table for row in mismatches_df.collect()
            )
            results.append(
                _result_from_violations("peer_schemas", "REGRESSION", mismatched_tables)
            )
        else:
            results.append(
                _missing_input_warning(
                    "peer_schemas", "REGRESSION", "snapshot of another release"
                )
            )
        return results

    return _evaluate_with_error_handling("snapshot", ["REGRESSION"], evaluate)


def _summarize_regressions_by_kind(
    name: str, drift_df: DataFrame, *extra_aggs: str
) -> list[RuleResult]:
    """Return one regression result per metric ``kind``, with the worst ``status`` and the maximum ``drift``."""
    worst_status_sql = "CASE WHEN any(status = 'FAIL') THEN 'FAIL' WHEN any(status = 'WARN') THEN 'WARN' ELSE 'PASS' END"
    per_kind_df = drift_df.groupBy("kind").agg(
        *map(
            F.expr,
            [f"{worst_status_sql} AS status", "max(drift) AS drift", *extra_aggs],
        )
    )
    results_df = per_kind_df.selectExpr(
        f"concat('{name}:', kind) AS rule", "'REGRESSION' AS pillar", "* EXCEPT (kind)"
    )
    return _collect_rule_results(results_df)


def _evaluate_manifest_rule(inventory: Inventory) -> RuleResult:
    manifest = read_manifest(inventory.folder)
    if manifest is None:
        return _missing_input_warning("manifest", "INVENTORY", "manifest")
    mismatches = [
        name
        for name, expected in manifest.items()
        if inventory.status(name, expected) == "COUNT_MISMATCH"
    ]
    return _result_from_violations("manifest", "INVENTORY", mismatches)


def _evaluate_quality_signal(
    results: Sequence[RuleResult], thresholds: Thresholds
) -> RuleResult:
    """Check that at least one structure rule fails and that the failure rate is within the threshold.

    A release should have enough dirty data to exercise the conform rules without being broken throughout.
    """
    statuses = [result.status for result in results if result.pillar == "STRUCTURE"]
    if "ERROR" in statuses:
        return RuleResult(
            "quality_signal",
            "PATHWAY",
            "ERROR",
            "Some structure rules have no result",
            False,
        )
    fail_count = statuses.count("FAIL")
    status = (
        "PASS"
        if 0 < fail_count <= thresholds.max_structure_failure_rate * len(statuses)
        else "FAIL"
    )
    return RuleResult(
        "quality_signal",
        "PATHWAY",
        status,
        f"{fail_count} of {len(statuses)} structure rules fail",
        False,
    )


def _evaluate_with_error_handling(
    name: str,
    pillars: Sequence[str],
    evaluate: Callable[[], list[RuleResult]],
    rule_suffixes: Sequence[str] = (),
) -> list[RuleResult]:
    """Evaluate a rule group, catching exceptions so that the other groups still run.

    Unreadable input is reported as FAIL for each of the group's pillars. Any other exception is reported as ERROR.
    """
    try:
        return evaluate()
    except Exception as error:
        reason = str(error).partition("\n")[0]
        log.warning("The %s rules could not run: %s", name, reason)
        if is_delivery_fault(error):
            return [
                RuleResult(name, pillar, "FAIL", f"Could not run: {reason}")
                for pillar in pillars
            ]
        rules = [f"{name}:{suffix}" for suffix in rule_suffixes] or [name]
        message = f"{type(error).__name__}: {reason}"
        return [
            RuleResult(rule, pillar, "ERROR", message)
            for pillar in pillars
            for rule in rules
        ]


def _collect_rule_results(results_df: DataFrame) -> list[RuleResult]:
    """Collect each row of a check's output as a ``RuleResult``, with the remaining columns as JSON in ``detail``."""
    rows = results_df.selectExpr(
        "rule", "pillar", "status", "to_json(struct(* EXCEPT (rule, pillar, status)))"
    ).collect()
    results = []
    for row in rows:
        detail = json.loads(row[-1])
        counts = [detail[name] for name in _AFFECTED_COUNT_COLUMNS if name in detail]
        affected_and_samples = sum(counts) if counts else None, detail.get(
            "sample_keys", ""
        )
        results.append(
            RuleResult(*row, row.rule not in ADVISORY_RULES, *affected_and_samples)
        )
    return results


def _result_from_violations(
    rule: str, pillar: str, violations: Sequence[str]
) -> RuleResult:
    names = ", ".join(violations)
    return RuleResult(
        rule,
        pillar,
        "FAIL" if violations else "PASS",
        names,
        affected=len(violations),
        samples=names,
    )


def _missing_input_warning(rule: str, pillar: str, input_name: str) -> RuleResult:
    return RuleResult(
        rule, pillar, "WARN", f"No {input_name} was supplied", blocking=False
    )
