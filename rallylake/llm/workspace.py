"""Scratch tables and shared input deduplication for multi-step operators."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylake.sources.files import TemporaryFolder
from rallylake.sources.scratch import new_scratch_location, scratch_scope

# Clean up shuffle files as soon as a step is written, and cap Arrow batches sent to Python at a few megabytes.
_SPARK_CONF_OVERRIDES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
_saved_settings: WeakKeyDictionary[SparkSession, list[dict[str, str]]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()

# Keep row groups small: a row can hold megabytes of packed numbers, and readers load a whole row group at once.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Workspace:
    """Materializes steps as Parquet under ``spark.checkpoint.dir``, so executor loss only affects the running step."""

    def __init__(self, spark: SparkSession, steps_dir: str, results_dir: str):
        self.spark = spark
        self._steps = steps_dir
        self._results = results_dir
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an intermediate table that lasts until it is released or the workspace closes."""
        return self._write(df, TemporaryFolder(self.spark, self._steps, label))

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a result table that remains readable after the workspace closes."""
        return self._write(df, TemporaryFolder(self.spark, self._results, label))

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).discard()

    def _write(self, df: DataFrame, folder: TemporaryFolder) -> DataFrame:
        df.write.options(**_PARQUET_OPTIONS).parquet(folder.child("rows"))
        table = self.spark.read.schema(df.schema).parquet(folder.child("rows"))
        self._folders[table] = folder
        return table


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    results_dir = new_scratch_location(spark, "results")
    with _override_spark_conf(spark), scratch_scope(spark):
        yield Workspace(spark, new_scratch_location(spark, "steps"), results_dir)


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`_SPARK_CONF_OVERRIDES`, restoring the session's config when its last open workspace closes."""
    with _lock:
        conf_stack = _saved_settings.setdefault(spark, [])
        conf_stack.append(
            {name: spark.conf.get(name) for name in _SPARK_CONF_OVERRIDES}
        )
        for name, value in _SPARK_CONF_OVERRIDES.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name, value in conf_stack.pop().items():
                spark.conf.set(name, value)


def join_texts(
    texts: DataFrame, notes: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join wide ``texts`` to narrow ``notes`` on a unique id, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(notes.hint("shuffle_hash"), on, how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_column`` value for each id.

    The id column is checked for duplicates first, so content is only shuffled if there are any.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if (
        non_null_df.groupBy(F.col(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    row = F.struct("*")
    keyed_df = non_null_df.select(
        F.col(id_column).alias("id"),
        row.alias("row"),
        F.struct(content_column, F.to_json(row)).alias("order"),
    )
    return (
        keyed_df.groupBy("id")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )
