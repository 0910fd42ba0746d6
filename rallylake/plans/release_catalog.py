"""Publish a release to the Spark catalog so that other sessions can query it by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rallylake.concurrency import map_concurrently
from rallylake.errors import MissingTableError
from rallylake.functions.reading import quoted
from rallylake.plans.dashboards import Dashboards
from rallylake.plans.gold import GOLD_JOB
from rallylake.plans.history import publish_logs
from rallylake.plans.ledger import get_latest_successful_run, require_successful_run
from rallylake.plans.reconcile import RECONCILE_JOB, publish_balances
from rallylake.plans.silver import SILVER_JOB
from rallylake.silver.catalog_views import CATALOG_VIEWS, CatalogView
from rallylake.silver.entities import SPECS
from rallylake.silver.spec import ConformSpec
from rallylake.sources.lake import Lake
from rallylake.sources.metastore import (
    ROWS_PER_BUCKET,
    BucketSpec,
    Namespace,
    describe_table,
    register_tables,
)
from rallylake.sources.scratch import create_literal_df

# Most queries join these four tables on match ID, so they are bucketed identically on that key.
MATCH_KEYS = {
    "matches": "id",
    "match_sides": "match_id",
    "match_players": "match_id",
    "match_games": "match_id",
}

_OBJECTS_SCHEMA = "object_name string, object_type string, row_count bigint, min_key bigint, max_key bigint, catalog_rows bigint"


def publish_catalog(lake: Lake, database: str | None = None) -> Namespace:
    """Sync the catalog with the lake's tables, logs, views, dashboards and reconciliation balances."""
    namespace = Namespace(lake, database, keep_current=True)
    register_tables(lake, namespace.database)
    publish_logs(namespace)
    if get_latest_successful_run(lake, SILVER_JOB):
        publish_silver(namespace)
    if get_latest_successful_run(lake, GOLD_JOB):
        Dashboards(lake).publish(namespace)
    if reconcile_run := get_latest_successful_run(lake, RECONCILE_JOB):
        publish_balances(namespace, reconcile_run.run_id)
    return namespace


def publish_silver(
    namespace: Namespace,
    entities: Sequence[str] = tuple(SPECS),
    views: Sequence[CatalogView] = CATALOG_VIEWS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Replace the ``conform_<entity>`` tables, then the views, from the latest successful silver run's accepted rows."""
    lake = namespace.lake
    run_id = require_successful_run(lake, SILVER_JOB).run_id
    versions = {
        entity: lake.version(SPECS[entity].silver_table, run_id) for entity in entities
    }
    if missing_entities := [
        entity for entity, version in versions.items() if version is None
    ]:
        raise MissingTableError(
            f"The latest silver run did not build {', '.join(missing_entities)}"
        )
    bucketed_versions = [versions[name] for name in MATCH_KEYS if name in versions]
    max_rows = max(
        (
            version.properties["reconciliation"]["accepted_rows"]
            for version in bucketed_versions
        ),
        default=0,
    )
    bucket_count = max(
        [
            BucketSpec.needed_for(max_rows, rows_per_bucket),
            *(version.bucket_count for version in bucketed_versions),
        ]
    )

    def publish_table(spec: ConformSpec) -> None:
        key_cols = [
            spec.layout.key,
            *(spec.layout[parent.column].read_name for parent in spec.parents),
        ]
        bucket_spec = (
            BucketSpec(key, bucket_count, rows_per_bucket)
            if (key := MATCH_KEYS.get(spec.entity))
            else None
        )
        namespace.replace_table(
            spec.job,
            versions[spec.entity],
            key_cols,
            bucket_spec,
            source=spec.layout.name,
        )

    map_concurrently(lake.spark, publish_table, (SPECS[entity] for entity in entities))
    qualified_names = {
        SPECS[entity].job: namespace.name_of(SPECS[entity].job) for entity in entities
    }
    for view in views:
        qualified_names[view.name] = namespace.replace_view(
            view.name, view.query.format_map(qualified_names), view.comment
        )


def collect_silver_object_stats(spark: SparkSession, database: str) -> DataFrame:
    """Collect statistics for each silver table and view, accessing it only by its catalog name.

    Returns each object's catalog type, actual row count, key range and row count from the catalog statistics.
    """
    key_by_object = {spec.job: spec.layout.key for spec in SPECS.values()} | {
        view.name: view.key for view in CATALOG_VIEWS
    }

    def collect_stats(name: str) -> tuple:
        qualified_name = f"{quoted(database)}.{name}"
        metadata = describe_table(spark, qualified_name)
        if metadata is None:
            raise MissingTableError(f"{qualified_name} is not in the catalog")
        stats = (
            spark.table(qualified_name)
            .selectExpr(
                "count(*)", f"min({key_by_object[name]})", f"max({key_by_object[name]})"
            )
            .first()
        )
        return (
            name,
            "VIEW" if metadata["type"] == "VIEW" else "TABLE",
            *stats,
            metadata.get("statistics", {}).get("num_rows"),
        )

    return create_literal_df(
        spark, map_concurrently(spark, collect_stats, key_by_object), _OBJECTS_SCHEMA
    )
