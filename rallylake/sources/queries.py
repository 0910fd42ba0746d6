"""Profiling queries for the raw tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylake.concurrency import map_concurrently
from rallylake.operators.joins import union_all
from rallylake.sources.catalog import ASSESSMENTS, SOURCES
from rallylake.sources.lake import Lake
from rallylake.sources.layout import Layout
from rallylake.sources.lineage import Lineage, count_record_versions
from rallylake.sources.logs import LogSpec
from rallylake.sources.release import RawRelease


def source_record_hashes(
    spark: SparkSession, source_dir: str, layout: Layout = ASSESSMENTS
) -> DataFrame:
    """Hash a source's raw records to compare loads and distinguish exact duplicates from revisions of an id."""
    return count_record_versions(
        RawRelease.from_folder(spark, source_dir).rows(layout), layout.key
    )
