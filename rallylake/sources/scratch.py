"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallylake.errors import RallylakeError
from rallylake.sources.files import TemporaryFolder

# Most stored bytes are hex hashes, which Snappy cannot compress and Zstandard halves. Most of the rest are ids,
# which Parquet v2 pages store with delta encoding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a new folder under ``spark.checkpoint.dir``, kept until its :func:`scratch_scope` or the application ends."""
    scope = _scope.get()
    return TemporaryFolder(
        spark, scope.path if scope else _checkpoint_root(spark), f"rallylake-{label}"
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Results must be published before the block ends."""
    folder = TemporaryFolder(spark, _checkpoint_root(spark), "rallylake-run")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the query plan. Unlike an RDD checkpoint, it lets
    downstream steps prune columns and choose join strategies based on actual sizes.
    """
    spark = df.sparkSession
    path = f"{new_scratch_location(spark, label)}/rows"
    df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows (e.g. one per rule or table) that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RallylakeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # Local mode runs on one machine, so the system temp folder works as shared storage. Only its subfolders are used.
    return Path(tempfile.gettempdir()).as_uri()
