"""Lineage columns that record the origin of each stored row."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake import __version__
from rallylake.errors import DeliveryError
from rallylake.functions.hashing import record_hash
from rallylake.operators.joins import join_dimension
from rallylake.sources.scratch import materialize

BRONZE_COLUMNS = (
    "_run_id",
    "_job",
    "_job_version",
    "_release",
    "_loaded_at",
    "_file_name",
    "_file_path",
    "_file_size",
    "_file_modified_at",
    "_record_hash",
)


@dataclass(frozen=True)
class Lineage:
    """Lineage metadata for a single job run on a release."""

    job: str
    release: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def columns(self) -> dict[str, Column]:
        return {
            "_run_id": F.lit(self.run_id),
            "_job": F.lit(self.job),
            "_job_version": F.lit(__version__),
            "_release": F.lit(self.release),
            "_loaded_at": F.current_timestamp(),
        }

    def properties(self) -> dict[str, str]:
        """Return the lineage metadata as table properties."""
        return {
            "run_id": self.run_id,
            "job": self.job,
            "job_version": __version__,
            "release": self.release,
        }


def with_file_lineage(source_df: DataFrame, lineage: Lineage) -> DataFrame:
    """Append the bronze lineage columns to a batch or streaming DataFrame read directly from files."""
    conflicting_columns = [
        name for name in source_df.columns if name.lower() in BRONZE_COLUMNS
    ]
    if conflicting_columns:
        raise DeliveryError(
            f"Source columns {conflicting_columns} would be overwritten by lineage columns"
        )
    file_metadata = source_df.metadataColumn("_metadata")
    return source_df.withColumns(
        {
            **lineage.columns(),
            "_file_name": file_metadata["file_name"],
            "_file_path": file_metadata["file_path"],
            "_file_size": file_metadata["file_size"],
            "_file_modified_at": file_metadata["file_modification_time"],
            "_record_hash": record_hash(source_df.columns),
        }
    )


def count_record_versions(df: DataFrame, key: str) -> DataFrame:
    """For each distinct record, count its exact ``copies`` and the distinct ``versions`` sharing its non-null key."""
    copy_counts = df.groupBy(record_hash(df.columns).alias("record_hash"), key).agg(
        F.count("*").alias("copies")
    )
    distinct_records = materialize(copy_counts, "records")
    version_counts = distinct_records.groupBy(key).agg(F.count("*").alias("versions"))
    return join_dimension(distinct_records, version_counts, key).select(
        "record_hash", key, "copies", "versions"
    )
