"""Register published tables, logs and views in the Spark catalog so other sessions can query them.

All tables are external and point to files in the lake, so no catalog command can delete data. A replacement table is
created, annotated and analyzed under a staging name, and renamed to the target name only once it is complete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylake.concurrency import map_concurrently
from rallylake.errors import PublishError
from rallylake.functions.hashing import schema_hash
from rallylake.functions.reading import quoted, text_literal
from rallylake.sources.lake import Lake, TableVersion
from rallylake.sources.scratch import PARQUET_OPTIONS
from rallylake.sources.logs import RUN_ID, RUN_ID_FROM_PATH, StoredLog

LAYERS = ("bronze", "silver", "quarantine", "gold", "models", "operations")
ROWS_PER_BUCKET = 4_000_000

_MIN_BUCKETS = 8
_BUCKET_OVERLOAD_FACTOR = 4
_LAKE_VERSION_PROPERTY = "lake_version"


class BucketSpec(NamedTuple):
    """Bucketing config. Tables with the same bucket ``count`` on their join key join and group on it without a shuffle."""

    key: str
    count: int
    rows_per_bucket: int = ROWS_PER_BUCKET

    @staticmethod
    def needed_for(row_count: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
        """Return the bucket count, rounded up to a power of two so a smaller release's count divides a larger one's."""
        return max(
            _MIN_BUCKETS, 1 << (max(row_count - 1, 0) // rows_per_bucket).bit_length()
        )

    def are_crowded_by(self, df: DataFrame) -> bool:
        bucket_sizes = df.groupBy(_bucket_id(self)).count()
        return not bucket_sizes.filter(
            F.col("count") > _BUCKET_OVERLOAD_FACTOR * self.rows_per_bucket
        ).isEmpty()

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket id so that each bucket is written as one file instead of one per task."""
        return (
            df.withColumn("_bucket", _bucket_id(self))
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def save(self, rebalanced_df: DataFrame, name: str, path: str) -> None:
        writer = (
            rebalanced_df.write.options(**PARQUET_OPTIONS)
            .bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(name, "parquet", path=path)

    def stage(self, lake: Lake, table: str, rebalanced_df: DataFrame) -> TableVersion:
        """Stage a bucketed lake table. Spark only writes buckets for catalog tables, so a temporary one is used."""
        suffix = uuid.uuid4().hex
        staging_table = f"staged_{suffix}"
        folder = f"rows-{suffix}"
        try:
            self.save(
                rebalanced_df, staging_table, lake.folder.child(f"{table}/{folder}")
            )
        finally:
            lake.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        return TableVersion(
            table,
            [folder],
            rebalanced_df.schema.jsonValue(),
            bucketed_by=self.key,
            bucket_count=self.count,
        )


class Namespace:
    """The catalog database for a release, named ``release_<name>`` by default.

    With ``keep_current``, tables that already point to the given lake table version are skipped.
    """

    def __init__(
        self, lake: Lake, database: str | None = None, keep_current: bool = False
    ):
        self.lake = lake
        self.spark = lake.spark
        self.keep_current = keep_current
        self.database = database or f"release_{lake.release}"
        location = text_literal(lake.folder.child("catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {location}"
        )

    def name_of(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def replace_table(
        self,
        name: str,
        version: TableVersion,
        keys: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        **properties,
    ) -> None:
        """Register a version with its comment, properties, size, row count and column statistics for ``keys``.

        Data is copied into ``buckets`` only if it is not already bucketed that way. Bucketing is skipped if a hot key
        would skew a bucket: each bucket is read by a single task, whereas AQE can split a skewed shuffle partition.
        """

        def create_table(staging_table: str) -> None:
            already_bucketed = buckets and (buckets.key, buckets.count) == (
                version.bucketed_by,
                version.bucket_count,
            )
            if (
                buckets
                and not already_bucketed
                and not buckets.are_crowded_by(self.lake.scan(version))
            ):
                self._copy_in_buckets(staging_table, name, version, buckets)
            else:
                self._attach(staging_table, version)
            columns_clause = (
                f"FOR COLUMNS {', '.join(map(quoted, keys))}" if keys else ""
            )
            self.spark.sql(
                f"ANALYZE TABLE {staging_table} COMPUTE STATISTICS {columns_clause}"
            )

        lake_version = f"{self.lake.folder.child(version.table)}@{version.number}"
        self._replace(
            name,
            create_table,
            {
                "comment": version.comment,
                **version.properties,
                **properties,
                _LAKE_VERSION_PROPERTY: lake_version,
            },
        )

    def replace_log(self, log: StoredLog) -> str:
        """Register the view ``log_<name>`` over the records of all runs and return its qualified name.

        The view reads the log folder directly through the table ``log_<name>_files``, so later appends are visible
        without registering it again, though a session that has already read the log must ``REFRESH`` that table. Only
        new fields require re-registration. No statistics are stored, since the next append would make them stale.
        """
        name = f"log_{log.name}"
        schema = log.read().drop(RUN_ID).schema
        source = f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {text_literal(log.folder.path)}"
        self._replace(
            f"{name}_files",
            lambda staging_table: self.spark.sql(
                f"CREATE TABLE {staging_table} ({_columns_ddl(schema)}) {source}"
            ),
            {
                "comment": f"The files behind {name}",
                _LAKE_VERSION_PROPERTY: f"{log.folder.path}@{schema_hash(schema)}",
            },
        )
        query = f"SELECT *, {RUN_ID_FROM_PATH} AS {RUN_ID} FROM {self.name_of(f'{name}_files')}"
        return self.replace_view(name, query, f"What every run logged as {log.name}")

    def replace_view(
        self, name: str, query: str, comment: str = "", **properties
    ) -> str:
        """Create or replace a persistent view and return its qualified name."""
        assignments = _format_properties({"release": self.lake.release, **properties})
        metadata_clause = (
            f"COMMENT {text_literal(comment)} TBLPROPERTIES ({assignments})"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(name)} {metadata_clause} AS {query}"
        )
        return self.name_of(name)

    def _replace(
        self,
        name: str,
        create_table: Callable[[str], object],
        properties: Mapping[str, object],
    ) -> None:
        existing = describe_table(self.spark, self.name_of(name))
        if existing and existing["type"] == "MANAGED":
            raise PublishError(
                f"{self.name_of(name)} is a managed table, which would lose its data if replaced"
            )
        if (
            existing
            and self.keep_current
            and existing.get("table_properties", {}).get(_LAKE_VERSION_PROPERTY)
            == properties[_LAKE_VERSION_PROPERTY]
        ):
            return

        staging_table = self.name_of(f"{name}_{uuid.uuid4().hex}")
        try:
            create_table(staging_table)
            self.spark.sql(
                f"ALTER TABLE {staging_table} SET TBLPROPERTIES ({_format_properties(properties)})"
            )
            if existing:
                self.spark.sql(
                    f"DROP {'VIEW' if existing['type'] == 'VIEW' else 'TABLE'} {self.name_of(name)}"
                )
            self.spark.sql(
                f"ALTER TABLE {staging_table} RENAME TO {self.name_of(name)}"
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _attach(self, staging_table: str, version: TableVersion) -> None:
        columns = _columns_ddl(StructType.fromJson(version.schema))
        create_sql = f"CREATE TABLE {staging_table} ({columns}) USING parquet"
        paths = self.lake.paths(version)
        if version.bucketed_by:
            key = quoted(version.bucketed_by)
            create_sql += f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.bucket_count} BUCKETS"
        if version.partitioned_by is None:
            (path,) = paths
            self.spark.sql(f"{create_sql} LOCATION {text_literal(path)}")
            return
        column = quoted(version.partitioned_by)
        root = self.lake.folder.child(version.table)
        self.spark.sql(
            f"{create_sql} PARTITIONED BY ({column}) LOCATION {text_literal(root)}"
        )
        locations = {
            text_literal(path.rpartition("=")[2]): text_literal(path) for path in paths
        }
        if partitions := " ".join(
            f"PARTITION ({column} = {value}) LOCATION {loc}"
            for value, loc in locations.items()
        ):
            self.spark.sql(f"ALTER TABLE {staging_table} ADD {partitions}")

    def _copy_in_buckets(
        self, staging_table: str, name: str, version: TableVersion, buckets: BucketSpec
    ) -> None:
        path = self.lake.folder.child(f"catalog/{name}/rows-{uuid.uuid4().hex}")
        buckets.save(buckets.gather(self.lake.scan(version)), staging_table, path)


def describe_table(spark: SparkSession, name: str) -> dict | None:
    """Return a table's or view's metadata (``type``, ``comment``, ``table_properties``, ``statistics``), or None."""
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def register_tables(
    lake: Lake, database: str | None = None, layers: Sequence[str] = LAYERS
) -> list[str]:
    """Register the latest version of each table as ``<database>.<layer>_<table>`` and return the qualified names."""
    namespace = Namespace(lake, database, keep_current=True)
    latest_versions = (
        lake.version(f"{layer}/{table}")
        for layer in layers
        for table in lake.folder.names(layer)
    )
    versions = {
        version.table.replace("/", "_"): version
        for version in latest_versions
        if version
    }
    map_concurrently(
        lake.spark, lambda name: namespace.replace_table(name, versions[name]), versions
    )
    return list(map(namespace.name_of, versions))


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _bucket_id(buckets: BucketSpec) -> Column:
    return F.pmod(F.hash(buckets.key), F.lit(buckets.count))


def _format_properties(properties: Mapping[str, object]) -> str:
    serialized = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in properties.items()
    }
    return ", ".join(
        f"{text_literal(name)} = {text_literal(value)}"
        for name, value in serialized.items()
    )
