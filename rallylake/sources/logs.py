"""Append-only logs with a declared schema.

A log's schema is stored alongside it and evolves only by adding nullable fields, so records from all runs can be read
together. Appends are validated before writing, atomic, and idempotent: each is named after its content digest, so
repeating an append adds nothing.

    <log>/_schema/00000001.json                 one file per schema version
    <log>/run_id=<run>/<content digest>/        one folder per append
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from rallylake.errors import LogSchemaError, MissingTableError, RallylakeError
from rallylake.functions.reading import quoted
from rallylake.sources.files import Folder, TemporaryFolder
from rallylake.sources.scratch import materialize, scratch_scope

RUN_ID = "run_id"
# The run id is derived from the file path, so filtering on it skips the files of other runs.
RUN_ID_FROM_PATH = f"regexp_extract(_metadata.file_path, '.*/{RUN_ID}=([^/]+)/', 1)"

# Serialize to JSON at full precision, independently of the session config.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    **dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ),
}


@dataclass(frozen=True)
class LogSpec:
    """A writer's log definition: ``fields`` as a DDL string, and the names of the ``required`` (non-null) fields."""

    name: str
    fields: str
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        fields = StructType.fromDDL(self.fields)
        if undeclared := set(self.required) - set(fields.names):
            raise LogSchemaError(
                self.name, min(undeclared), "is required but not declared"
            )
        return StructType(
            [
                StructField(field.name, field.dataType, field.name not in self.required)
                for field in fields
            ]
        )

    def with_optional(self, fields: str) -> LogSpec:
        return replace(self, fields=f"{self.fields}, {fields}")


def align(df: DataFrame, schema: StructType, log_name: str) -> DataFrame:
    """Select the schema's fields in order, dropping undeclared columns and filling missing optional ones with null.

    Types are not coerced: a type mismatch, duplicate field or missing required field raises an error. No data is read.
    """
    input_fields = {field.name.lower(): field for field in df.schema}
    name_counts = Counter(map(str.lower, df.columns))
    select_exprs = []
    for field in schema:
        if name_counts[field.name.lower()] > 1:
            raise LogSchemaError(log_name, field.name, "is given more than once")
        actual = input_fields.get(field.name.lower())
        expected_type = field.dataType.simpleString()
        if actual is None or actual.dataType == NullType():
            if not field.nullable:
                raise LogSchemaError(log_name, field.name, "is required but lacking")
            select_exprs.append(
                f"CAST(NULL AS {expected_type}) AS {quoted(field.name)}"
            )
        elif actual.dataType.simpleString() != expected_type:
            raise LogSchemaError(
                log_name,
                field.name,
                f"is declared as {expected_type}, not {actual.dataType.simpleString()}",
            )
        else:
            select_exprs.append(f"{quoted(actual.name)} AS {quoted(field.name)}")
    return df.selectExpr(*select_exprs)


def evolve_schema(
    stored: StructType | None, declared: StructType, log_name: str
) -> StructType:
    """Append newly declared fields to the stored schema, if any. Fields that are no longer declared are retained."""
    for name, count in Counter(map(str.lower, declared.names)).items():
        if name == RUN_ID:
            raise LogSchemaError(log_name, name, "is added by the log itself")
        if count > 1:
            raise LogSchemaError(log_name, name, "is declared more than once")
    if stored is None:
        return declared
    stored_fields = {field.name.lower(): field for field in stored}
    for field in declared:
        existing = stored_fields.get(field.name.lower())
        if (
            existing
            and existing.dataType.simpleString() != field.dataType.simpleString()
        ):
            raise LogSchemaError(
                log_name,
                field.name,
                f"cannot change its type from {existing.dataType.simpleString()}",
            )
        if not field.nullable and (existing is None or existing.nullable):
            raise LogSchemaError(
                log_name,
                field.name,
                "cannot become required, since earlier records may lack it",
            )
    return StructType(
        [
            *stored,
            *(field for field in declared if field.name.lower() not in stored_fields),
        ]
    )


class StoredLog:
    """A log stored in its own folder. Multiple runs can declare schemas and append concurrently."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = name

    def schema(self) -> StructType | None:
        return self._latest_schema()[1]

    def declare(self, declared: StructType) -> StructType:
        """Persist any newly declared fields and return the resulting schema."""
        while True:
            version, stored = self._latest_schema()
            schema = evolve_schema(stored, declared, self.name)
            if schema == stored:
                return schema
            try:
                self.folder.create_text(
                    f"_schema/{version + 1:08d}.json", schema.json()
                )
            except FileExistsError:
                if self._latest_schema()[0] == version:
                    raise

    def append(self, declared: StructType, df: DataFrame, run_id: str) -> DataFrame:
        """Append a run's records and return them as stored.

        A validation error names the offending field. Neither the records nor the schema change are persisted in that
        case, so an incorrectly declared field can still be corrected.
        """
        if not re.fullmatch(r"[\w-]+", run_id, re.ASCII):
            raise RallylakeError(
                f"Run id {run_id!r} may hold only letters, digits, hyphens and underscores."
            )
        schema = evolve_schema(self.schema(), declared, self.name)
        aligned_df = align(df, schema, self.name)
        with scratch_scope(self.spark):
            # Compute once so that validation and the write see the same records.
            aligned_df = (
                aligned_df.coalesce(1)
                if df.isLocal()
                else materialize(aligned_df.hint("rebalance"), "log")
            )
            append_dir = f"{RUN_ID}={run_id}/{self._check(aligned_df, schema)}"
            if self.declare(declared) != schema:
                # A concurrent run changed the schema, so retry and validate against the new one.
                return self.append(declared, df, run_id)
            if not self.folder.exists(append_dir):
                staging_dir = TemporaryFolder(self.spark, self.folder.path, "_draft")
                aligned_df.write.mode("append").parquet(staging_dir.path)
                staging_dir.keep_as(self.folder.child(append_dir))
        return self.spark.read.schema(schema).parquet(self.folder.child(append_dir))

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the records of one or all runs, with their ``run_id``. Fields added later are null in older records."""
        if not self.folder.exists():
            raise MissingTableError(f"Nothing was logged to {self.folder.path}")
        schema = self.schema()
        reader = self.spark.read.option("recursiveFileLookup", True)
        reader = (
            reader.option("mergeSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        run_dir = f"{RUN_ID}={run_id}"
        df = reader.parquet(
            self.folder.child(run_dir)
            if run_id and self.folder.exists(run_dir)
            else self.folder.path
        )
        df = df.withColumn(RUN_ID, F.expr(RUN_ID_FROM_PATH))
        return df if run_id is None else df.filter(F.col(RUN_ID) == run_id)

    def query(self, *run_ids: str) -> str:
        """Build view SQL that unions the given runs on their common columns. Each run must have written to this log."""
        paths = {
            run_id: self.folder.child(f"{RUN_ID}={run_id}/*") for run_id in run_ids
        }
        run_columns = [self.spark.read.parquet(path).columns for path in paths.values()]
        fields = ", ".join(
            quoted(name)
            for name in run_columns[0]
            if all(name in columns for columns in run_columns)
        )
        return " UNION ALL ".join(
            f"SELECT {fields}, '{run_id}' AS {RUN_ID} FROM parquet.{quoted(path)}"
            for run_id, path in paths.items()
        )

    def _check(self, df: DataFrame, schema: StructType) -> str:
        """Validate that required fields have no nulls and return a content digest of the records.

        The digest sums a hash of each record's non-null fields, so it is unaffected by row order or by fields added
        to the schema later.
        """
        required = [field.name for field in schema if not field.nullable]
        hashed_df = df.withColumn(
            "_hash", F.sha2(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS), 256)
        )
        hash_sums = ", ".join(
            f"sum(CAST(conv(substr(_hash, {pos}, 16), 16, 10) AS decimal(20)))"
            for pos in (1, 17)
        )
        checksum, *null_counts = hashed_df.selectExpr(
            f"concat_ws(':', count(*), {hash_sums})",
            *(f"count_if({quoted(name)} IS NULL)" for name in required),
        ).first()
        for name, count in zip(required, null_counts):
            if count:
                raise LogSchemaError(
                    self.name, name, f"is required but null in {count} of the records"
                )
        return hashlib.sha256(checksum.encode()).hexdigest()[:32]

    def _latest_schema(self) -> tuple[int, StructType | None]:
        latest_file = max(self.folder.names("_schema"), default=None)
        if latest_file is None:
            return 0, None
        schema_json = json.loads(self.folder.read_text(f"_schema/{latest_file}"))
        return int(latest_file.removesuffix(".json")), StructType.fromJson(schema_json)
