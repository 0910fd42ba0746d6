"""Versioned table storage for one release, using plain Parquet.

A table is replaced by writing its rows to a new folder and then creating a small numbered JSON manifest that points to
that folder. Readers use the highest version number, so they never see partial writes, and nothing is overwritten or
deleted. Operational logs are append-only and follow the rules in :mod:`rallylake.sources.logs`.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rallylake.errors import (
    ConcurrentPublishError,
    MissingTableError,
    PublishError,
    RallylakeError,
)
from rallylake.operators.keys import compute_key_stats
from rallylake.sources.files import Folder
from rallylake.sources.logs import LogSpec, StoredLog
from rallylake.sources.scratch import (
    PARQUET_OPTIONS,
    new_scratch_location,
    create_literal_df,
)

DEFAULT_RELEASE = "current"
LOAD_PARTITION_COLUMN = "load"


def is_valid_release_name(name: str) -> bool:
    """Check that a release name has only letters, digits and underscores, as it is used in folder and view names."""
    return re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name) is not None


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table. ``number`` is 0 until the version is published.

    A table that is ``partitioned_by`` a column has a folder ``load=<write>/<column>=<value>`` for each partition. One
    that is ``bucketed_by`` a key has its files in ``bucket_count`` buckets, which a catalog can use without a rewrite.
    """

    table: str
    folders: Sequence[str]
    schema: Mapping
    number: int = 0
    comment: str = ""
    properties: Mapping[str, object] = field(default_factory=dict)
    partitioned_by: str | None = None
    bucketed_by: str | None = None
    bucket_count: int = 0


class PublishResult(NamedTuple):
    """Key validation results for staged rows, and whether the rows were published."""

    staged_rows: int
    null_keys: int
    duplicate_keys: int
    published: bool


class Lake:
    """A store of tables with names like ``silver/players``, rooted at ``<location>/<release>``.

    If no location is given, tables are stored in a scratch folder for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        release: str = DEFAULT_RELEASE,
    ):
        if not is_valid_release_name(release):
            raise RallylakeError(
                f"Release name {release!r} may hold only letters, digits and underscores."
            )
        self.spark = spark
        self.release = release
        self.folder = Folder(
            spark, f"{location or new_scratch_location(spark, 'lake')}/{release}"
        )

    def stage(self, table: str, rows: DataFrame) -> TableVersion:
        """Write rows to a new folder that is not visible to readers until published."""
        folder_name = f"rows-{uuid.uuid4().hex}"
        rows.write.options(**PARQUET_OPTIONS).parquet(
            self.folder.child(f"{table}/{folder_name}")
        )
        return TableVersion(table, [folder_name], rows.schema.jsonValue())

    def publish(
        self,
        staged: TableVersion,
        comment: str = "",
        after: int | None = None,
        **properties,
    ) -> TableVersion:
        """Commit staged rows as the table's next version.

        For optimistic concurrency control, pass the version number the rows were derived from as ``after``. If another
        writer has published since then, this raises an error instead of losing that update.
        """
        if after is None:
            after = max(self._numbers(staged.table), default=0)
        version = replace(
            staged, number=after + 1, comment=comment, properties=properties
        )
        try:
            self.folder.create_text(
                self._pointer(staged.table, version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{staged.table} changed since version {after}"
            ) from error
        return version

    def replace(
        self, table: str, rows: DataFrame, comment: str = "", **properties
    ) -> DataFrame:
        """Stage and publish rows, and return them as read back from storage."""
        return self.scan(self.publish(self.stage(table, rows), comment, **properties))

    def offer(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        comment: str = "",
        **properties,
    ) -> PublishResult:
        """Replace the table only if the staged rows have no null or duplicate keys; otherwise leave it unchanged."""
        staged = self.stage(table, rows)
        key_stats = compute_key_stats(self.scan(staged), key).first()
        is_valid = key_stats.null_key_rows == 0 and key_stats.duplicate_keys == 0
        if is_valid:
            self.publish(staged, comment, row_count=key_stats.row_count, **properties)
            published_count = self.read(table).count()
            if published_count != key_stats.row_count:
                raise PublishError(
                    f"{table} shows {published_count} rows, but {key_stats.row_count} were staged"
                )
        return PublishResult(
            key_stats.row_count,
            key_stats.null_key_rows,
            key_stats.duplicate_keys,
            is_valid,
        )

    def replace_keyed(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        comment: str = "",
        **properties,
    ) -> int:
        """Like :meth:`offer`, but raise an error if key validation fails. Return the published row count."""
        result = self.offer(table, rows, key, comment, **properties)
        if not result.published:
            raise PublishError(
                f"{table} has {result.null_keys} null and {result.duplicate_keys} repeated keys"
            )
        return result.staged_rows

    def version(self, table: str, run_id: str | None = None) -> TableVersion | None:
        """Return the latest published version, optionally filtered by ``run_id``, or None if there is none."""
        for number in sorted(self._numbers(table), reverse=True):
            version = TableVersion(
                **json.loads(self.folder.read_text(self._pointer(table, number)))
            )
            if run_id in (None, version.properties.get("run_id")):
                return version
        return None

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        version = self.version(table, run_id)
        if version is None:
            raise MissingTableError(f"{table} is not published in {self.folder.path}")
        return self.scan(version)

    def scan(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_literal_df(self.spark, [], schema.simpleString())
        reader = self.spark.read.schema(schema)
        if version.partitioned_by is None:
            return reader.parquet(*self.paths(version))
        df = reader.option("basePath", self.folder.child(version.table)).parquet(
            *self.paths(version)
        )
        return df.select(*schema.names)

    def paths(self, version: TableVersion) -> list[str]:
        return [
            self.folder.child(f"{version.table}/{name}") for name in version.folders
        ]

    def log(self, log: LogSpec | str) -> StoredLog:
        name = log if isinstance(log, str) else log.name
        return StoredLog(self.spark, self.folder.child(f"logs/{name}"), name)

    def logs(self) -> list[StoredLog]:
        return [self.log(name) for name in self.folder.names("logs")]

    def append_log(self, log: LogSpec, records: DataFrame, run_id: str) -> DataFrame:
        """Append a run's records to a log and return the stored records with the columns that ``log`` declares."""
        schema = log.schema
        return self.log(log).append(schema, records, run_id).select(*schema.names)

    def has_log(self, log: LogSpec | str) -> bool:
        return self.log(log).folder.exists()

    def read_log(self, log: LogSpec | str, run_id: str | None = None) -> DataFrame:
        """Read log records with their ``run_id``, optionally filtered to one run."""
        return self.log(log).read(run_id)

    def _numbers(self, table: str) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.folder.names(f"{table}/versions")
        ]

    @staticmethod
    def _pointer(table: str, version_number: int) -> str:
        return f"{table}/versions/{version_number:08d}.json"
