"""Access a release either as raw source tables or as cleaned entities with one typed row per id."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylake.concurrency import map_concurrently, once
from rallylake.errors import DeliveryError
from rallylake.operators.dedupe import select_best_rows
from rallylake.sources.catalog import ENTITIES
from rallylake.sources.layout import Layout


class RawRelease:
    """The raw source tables, including duplicate and invalid rows. Tables are loaded lazily on first use."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RawRelease:
        """Read each table from ``<folder>/<name>.parquet``, which can be a single file or a folder of files."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_database(
        cls, spark: SparkSession, database: str, prefix: str = ""
    ) -> RawRelease:
        """Read each table from the catalog table or view ``<database>.<prefix><name>``."""
        return cls(spark, lambda name: spark.table(f"{database}.{prefix}{name}"))

    @once
    def stored(self, name: str) -> DataFrame:
        """Load a table with its source schema."""
        try:
            return self._load(name)
        except AnalysisException as error:
            raise DeliveryError(
                f"The source {name} cannot be opened: {error.getMessage()}"
            ) from error

    def open(self, *layouts: Layout) -> list[DataFrame]:
        """Load multiple source tables, listing their files concurrently."""
        return map_concurrently(
            self.spark, self.stored, (layout.name for layout in layouts)
        )

    @once
    def rows(self, layout: Layout) -> DataFrame:
        """Return the raw values aligned to the layout's column names."""
        return layout.align(self.stored(layout.name))

    def tidied(self, layout: Layout) -> DataFrame:
        return layout.tidy(self.rows(layout))

    def best(self, layout: Layout) -> DataFrame:
        """Deduplicate the normalized rows, keeping the best row for each id."""
        return select_best_rows(self.tidied(layout), layout.key, layout.columns[1:])

    def kept(self) -> CleanRelease:
        """Return the deduplicated, typed release without rejecting any ids."""
        return CleanRelease(
            self.spark,
            lambda entity: ENTITIES[entity].read(self.best(ENTITIES[entity])),
        )


class CleanRelease:
    """Entities with unique ids and typed values, from either a deduplicated raw release or accepted silver rows."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> CleanRelease:
        return RawRelease.from_folder(spark, folder).kept()

    @once
    def table(self, entity: str) -> DataFrame:
        return self._load(entity)

    def tables(self, *entities: str) -> list[DataFrame]:
        """Load multiple entities, listing their files concurrently."""
        return map_concurrently(self.spark, self.table, entities)

    @once
    def release_date(self) -> date | None:
        """Return the month of the latest delivery batch."""
        return self.table("batches").agg(F.max("batch_date")).first()[0]
