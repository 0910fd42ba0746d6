"""Apply a conform spec: each distinct source row is either accepted or quarantined with a single reason."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently
from rallylake.errors import ReconciliationError
from rallylake.functions.calendar import day_literal
from rallylake.functions.hashing import record_hash, surrogate_key
from rallylake.operators.dedupe import (
    select_best_rows,
    count_distinct_rows,
    flag_best_rows,
)
from rallylake.operators.id_sets import (
    flag_members,
    build_id_set,
    find_candidate_duplicate_ids,
    set_difference,
)
from rallylake.operators.joins import join_dimension
from rallylake.operators.rules import (
    ACCEPTED,
    DUPLICATE,
    first_failed_rule_index,
    value_for_rule,
    verdict,
)
from rallylake.operators.sieve import split_by_candidate_ids
from rallylake.silver.entities import SPECS
from rallylake.silver.spec import ConformSpec, ParentReference
from rallylake.sources.catalog import ENTITIES
from rallylake.sources.lake import Lake
from rallylake.sources.layout import FieldKind
from rallylake.sources.lineage import Lineage
from rallylake.sources.metastore import BucketSpec
from rallylake.sources.release import CleanRelease, RawRelease
from rallylake.sources.scratch import materialize, scratch_scope

WARNING = "WARNING"
QUALITY_STATUSES = (ACCEPTED, WARNING)
SILVER_COLUMNS = (
    "_run_id",
    "_job",
    "_job_version",
    "_release",
    "_loaded_at",
    "_source_table",
    "_record_hash",
    "_copies",
    "_quality_status",
)


@dataclass(frozen=True)
class ConformResult:
    """Conform output. Each DataFrame has normalized ``source`` values, a ``copies`` count and a ``broken`` rule index.

    ``passing`` holds the valid rows before the finish step and final rules. It is a superset of ``accepted`` and is
    cheaper to compute.
    """

    accepted: DataFrame
    rejected: DataFrame
    passing: DataFrame


class Reconciliation(NamedTuple):
    """Source row counts by outcome for one entity. ``difference`` is the number of rows unaccounted for."""

    job: str
    source_rows: int
    exact_duplicates: int
    accepted_rows: int
    key_duplicates: int
    rejected_rows: int
    difference: int


RECONCILIATION_SCHEMA = "job string, " + ", ".join(
    f"{name} bigint" for name in Reconciliation._fields[1:]
)


def conform(spec: ConformSpec, raw: RawRelease, parents: CleanRelease) -> ConformResult:
    """Validate an entity's raw rows against the accepted rows in ``parents``, evaluating the rules only once."""
    layout = spec.layout
    is_valid = F.isnull("broken")
    row_rule_count = len(spec.row_rules)
    evaluated_df = materialize(
        _apply_rules(
            spec, _deduplicate_and_join_parents(spec, raw, parents), raw, parents
        ),
        spec.job,
    )
    ranked_df = flag_best_rows(
        evaluated_df.filter("contested"),
        layout.key,
        layout.columns[1:],
        is_valid,
        "best",
    )
    failed_rule_index = F.coalesce(
        "broken",
        first_failed_rule_index([spec.all_rules[row_rule_count]], row_rule_count),
    )
    resolved_df = ranked_df.withColumn("broken", failed_rule_index).drop("best")
    if spec.finish:
        # Materialize because the finish step scans the accepted rows several times.
        resolved_df = materialize(resolved_df, "contested")
    df = _cast_columns(
        spec,
        evaluated_df.filter("NOT contested").unionByName(resolved_df).drop("contested"),
    )

    reject_columns = [layout.key, "source", "copies", "broken"]
    accepted_df, rejected_df = _add_derived_columns(
        spec, df.filter(is_valid)
    ), df.filter(~is_valid).select(*reject_columns)
    if spec.finish:
        accepted_df = spec.finish.apply(
            accepted_df, *parents.tables(*spec.finish.reads)
        )
    if spec.final_rules:
        final_df = accepted_df.withColumn(
            "broken", first_failed_rule_index(spec.final_rules, row_rule_count + 1)
        )
        accepted_df, rejected_df = final_df.filter(is_valid), rejected_df.union(
            final_df.filter(~is_valid).select(*reject_columns)
        )
    temp_columns = (name for name in accepted_df.columns if name.startswith("_"))
    return ConformResult(
        accepted_df.drop(*temp_columns), rejected_df, df.filter(is_valid)
    )


def build_accepted_release(raw: RawRelease) -> CleanRelease:
    """Build a release of the parent rows that silver would accept, skipping the cost of quarantining the rest."""

    def load_accepted(entity: str) -> DataFrame:
        spec = SPECS[entity]
        if spec.final_rules:
            raise ValueError(
                f"{entity} are only accepted by a full conform, because they have final rules"
            )
        parents.tables(*spec.needs)
        df = _join_parents(raw.tidied(spec.layout), spec.parents, parents)
        valid_df = _apply_rules(spec, df, raw, parents).filter("broken IS NULL")
        return _add_derived_columns(
            spec,
            _cast_columns(
                spec,
                select_best_rows(valid_df, spec.layout.key, spec.layout.columns[1:]),
            ),
        )

    parents = CleanRelease(raw.spark, load_accepted)
    return parents


def publish_entity(
    lake: Lake,
    spec: ConformSpec,
    raw: RawRelease,
    parents: CleanRelease,
    lineage: Lineage,
    bucket_spec: BucketSpec | None = None,
) -> Reconciliation:
    """Stage an entity's silver and quarantine tables, and publish them only if they account for every source row.

    The silver table is bucketed by ``bucket_spec``, unless a hot key would skew the buckets.
    """
    with scratch_scope(lake.spark):
        conformed, stage = conform(spec, raw, parents), lake.stage
        if bucket_spec and not bucket_spec.are_crowded_by(conformed.passing):
            # Shuffle into buckets before adding the hash columns, which make up most of the row size.
            conformed = replace(
                conformed, accepted=bucket_spec.gather(conformed.accepted)
            )
            stage = partial(bucket_spec.stage, lake)
        silver_df, quarantine_df = _build_output_tables(spec, conformed, lineage)
        staged_silver, staged_quarantine, source_count = run_concurrently(
            lake.spark,
            lambda: stage(spec.silver_table, silver_df),
            lambda: lake.stage(spec.quarantine_table, quarantine_df),
            raw.rows(spec.layout).count,
        )

    counts = reconcile(
        spec.job, source_count, lake.scan(staged_silver), lake.scan(staged_quarantine)
    )
    if counts.difference:
        raise ReconciliationError(f"Source rows are unaccounted for: {counts}")
    properties = {**lineage.properties(), "reconciliation": counts._asdict()}
    lake.publish(
        staged_silver, f"Accepted {spec.entity} from {spec.layout.name}", **properties
    )
    lake.publish(
        staged_quarantine,
        f"Rejected {spec.entity} from {spec.layout.name}",
        **properties,
    )
    return counts


def reconcile(
    job: str, source_count: int, silver_df: DataFrame, quarantine_df: DataFrame
) -> Reconciliation:
    """Reconcile the written tables with the source row count. Each written row represents ``_copies`` source rows."""
    written_df = silver_df.selectExpr(f"'{ACCEPTED}' AS verdict", "_copies").union(
        quarantine_df.select("verdict", "_copies")
    )
    counts = written_df.selectExpr(
        "coalesce(sum(_copies - 1), 0)",
        f"count_if(verdict = '{ACCEPTED}')",
        f"count_if(verdict = '{DUPLICATE}')",
        f"count_if(verdict NOT IN ('{ACCEPTED}', '{DUPLICATE}'))",
    ).first()
    return Reconciliation(job, source_count, *counts, source_count - sum(counts))


def build_verdict_report(lake: Lake, spec: ConformSpec) -> DataFrame:
    """Union an entity's stored accepted and quarantined rows. Headline columns are null for quarantined rows."""
    key = spec.layout.key
    accepted_df = lake.read(spec.silver_table).selectExpr(
        key, f"'{ACCEPTED}' AS verdict", *spec.headline
    )
    return accepted_df.unionByName(
        lake.read(spec.quarantine_table).select(key, "verdict"),
        allowMissingColumns=True,
    )


def _build_output_tables(
    spec: ConformSpec, conformed: ConformResult, lineage: Lineage
) -> tuple[DataFrame, DataFrame]:
    """Build the silver and quarantine DataFrames, including their audit columns."""
    audit_columns = {
        **lineage.columns(),
        "_source_table": F.lit(spec.layout.name),
        "_record_hash": record_hash(spec.layout.columns, inside="source"),
        "_copies": F.col("copies"),
    }
    status = F.expr(f"if({spec.warning}, '{WARNING}', '{ACCEPTED}')")
    silver_df = conformed.accepted.withColumns(
        {
            spec.surrogate_key: surrogate_key(spec.layout.key),
            **audit_columns,
            "_quality_status": status,
        }
    )
    quarantine_df = conformed.rejected.withColumns(
        {
            **_failed_rule_columns(spec),
            "source_values": F.to_json("source", {"ignoreNullFields": "false"}),
            **audit_columns,
        }
    )
    return silver_df.drop("source", "copies", "broken"), quarantine_df.drop(
        "source", "copies", "broken"
    )


def _failed_rule_columns(spec: ConformSpec) -> dict[str, Column]:
    """Build the columns describing a failed rule. ``rule_value`` is null for doubles, which have no exact text form."""
    rules = spec.all_rules
    failed_rule_index = F.col("broken")
    when_clauses = " ".join(
        f"WHEN {index} THEN string(source.{rule.column})"
        for index, rule in enumerate(rules)
        if spec.layout[rule.column].kind is not FieldKind.DOUBLE
    )
    return {
        "verdict": verdict(rules, failed_rule_index),
        "rule_id": value_for_rule(failed_rule_index, map(spec.rule_id, rules)),
        "rule_column": value_for_rule(
            failed_rule_index, (rule.column for rule in rules)
        ),
        "rule_value": F.expr(f"CASE broken {when_clauses} END"),
        "severity": value_for_rule(failed_rule_index, map(spec.severity, rules)),
        "detail": value_for_rule(failed_rule_index, (rule.detail for rule in rules)),
    }


def _deduplicate_and_join_parents(
    spec: ConformSpec, raw: RawRelease, parents: CleanRelease
) -> DataFrame:
    """Remove exact duplicates from the normalized rows and join their parent columns.

    Duplicate keys and orphan references are detected from the ids alone, so only candidate rows are shuffled for
    comparison and lookup. The remaining rows are joined only to parents that supply ``carry`` columns.
    """
    df, key = raw.tidied(spec.layout), spec.layout.key
    parent_dfs = dict(zip(spec.needs, parents.tables(*spec.needs)))
    key_only_parents = [parent for parent in spec.parents if not parent.carry]
    candidate_ids = {key: find_candidate_duplicate_ids(df, key)}
    for parent in key_only_parents:
        parent_ids = build_id_set(
            parent_dfs[parent.entity], ENTITIES[parent.entity].key
        )
        candidate_ids[parent.column] = set_difference(
            build_id_set(df, parent.column), parent_ids
        )

    required_columns = [
        key,
        *(parent.column for parent in key_only_parents if parent.required),
    ]
    candidate_df, clean_df = split_by_candidate_ids(
        df,
        candidate_ids,
        F.expr(" OR ".join(f"{name} IS NULL" for name in required_columns)),
    )
    candidate_df = _join_parents(
        count_distinct_rows(materialize(candidate_df, "doubtful"), key),
        key_only_parents,
        parents,
    )
    flag_columns = "contested", *(
        f"_orphan_{parent.column}" for parent in key_only_parents
    )
    clean_df = clean_df.withColumns(
        {"copies": F.lit(1), **dict.fromkeys(flag_columns, F.lit(False))}
    )
    return _join_parents(
        candidate_df.unionByName(clean_df),
        (parent for parent in spec.parents if parent.carry),
        parents,
    )


def _join_parents(
    df: DataFrame, references: Iterable[ParentReference], parents: CleanRelease
) -> DataFrame:
    """Add the ``carry`` columns and an ``_orphan_<column>`` flag for each parent reference."""
    for parent in references:
        parent_df = parents.table(parent.entity)
        key = ENTITIES[parent.entity].key
        if parent.carry:
            lookup_df = parent_df.selectExpr(
                f"{key} AS {parent.column}", "true AS _found", *parent.carry
            )
            df = join_dimension(df, lookup_df, parent.column)
        else:
            df = flag_members(df, parent.column, build_id_set(parent_df, key), "_found")
        orphan_sql = (
            "_found IS NOT TRUE"
            if parent.required
            else f"_found IS NOT TRUE AND {parent.column} IS NOT NULL"
        )
        df = df.withColumn(f"_orphan_{parent.column}", F.expr(orphan_sql)).drop(
            "_found"
        )
    return df


def _apply_rules(
    spec: ConformSpec, df: DataFrame, raw: RawRelease, parents: CleanRelease
) -> DataFrame:
    """Add ``broken``, the index of the first failed rule, to rows already joined to their parents.

    Typed columns are dropped afterwards, so each value is stored only once.
    """
    if spec.prepare:
        input_layouts = (ENTITIES[entity] for entity in spec.prepare.reads)
        df = spec.prepare.apply(
            df, *(layout.read(raw.tidied(layout)) for layout in input_layouts)
        )
    if spec.dated:
        df = df.withColumn("_release_date", day_literal(parents.release_date()))

    extra_columns = (
        name for name in _added_columns(spec, df) if not name.startswith("_orphan_")
    )
    return _cast_columns(spec, df).select(
        "source.*",
        *extra_columns,
        first_failed_rule_index(spec.row_rules).alias("broken"),
    )


def _cast_columns(spec: ConformSpec, df: DataFrame) -> DataFrame:
    return spec.layout.read(
        df,
        f"struct({', '.join(spec.layout.columns)}) AS source",
        *_added_columns(spec, df),
    )


def _add_derived_columns(spec: ConformSpec, df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in spec.derived.items()})


def _added_columns(spec: ConformSpec, df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in spec.layout.columns]
