import json
from datetime import date, datetime

import pytest

from rallylake.concurrency import run_concurrently, once
from rallylake.errors import (
    ConcurrentPublishError,
    DeliveryError,
    MissingTableError,
    PublishError,
    RallylakeError,
)
from rallylake.sources.catalog import REGIONS, TEAM_EXPORT
from rallylake.sources.files import Folder
from rallylake.sources.lake import Lake
from rallylake.sources.layout import read_export
from rallylake.sources.metastore import register_tables
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import (
    materialize,
    new_scratch_location,
    scratch_scope,
    create_literal_df,
)

TABLE = "gold/scores"


def create_scores_df(spark, *rows):
    return create_literal_df(spark, rows, "id bigint, score double")


def test_staged_rows_are_invisible_until_published(spark, lake):
    staged = lake.stage(TABLE, create_scores_df(spark, (1, 0.5)))
    with pytest.raises(MissingTableError):
        lake.read(TABLE)
    lake.publish(staged, "Scores", run_id="first")
    lake.replace(TABLE, create_scores_df(spark, (2, 0.7)), run_id="second")

    assert lake.read(TABLE).collect() == [(2, 0.7)]
    assert lake.read(TABLE, run_id="first").collect() == [(1, 0.5)]


def test_null_or_duplicate_keys_leave_published_version_unchanged(spark, lake):
    assert lake.offer(TABLE, create_scores_df(spark), ["id"]) == (0, 0, 0, True)
    assert lake.read(TABLE).columns == ["id", "score"]
    assert lake.replace_keyed(TABLE, create_scores_df(spark, (1, 0.5)), ["id"]) == 1

    assert lake.offer(
        TABLE, create_scores_df(spark, (None, 0.1), (None, 0.2), (3, 0.3)), ["id"]
    ) == (3, 2, 0, False)
    with pytest.raises(PublishError, match="1 repeated"):
        lake.replace_keyed(TABLE, create_scores_df(spark, (3, 0.3), (3, 0.3)), ["id"])
    assert lake.read(TABLE).collect() == [(1, 0.5)]


def test_publish_does_not_overwrite_concurrent_write(spark, lake):
    lake.replace(TABLE, create_scores_df(spark, (1, 0.5)))
    with pytest.raises(ConcurrentPublishError):
        lake.publish(lake.stage(TABLE, create_scores_df(spark, (2, 0.7))), after=0)
    assert lake.read(TABLE).collect() == [(1, 0.5)]


@pytest.mark.parametrize("name", ["", "../other", "a b", "_hidden"])
def test_unsafe_release_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(RallylakeError):
        Lake(spark, str(tmp_path), name)


def test_registered_tables_point_to_latest_version(spark, lake):
    for name in ("North", "South"):
        regions_df = create_literal_df(spark, [(1, name)], "id int, name string")
        lake.replace(
            "bronze/regions", regions_df, "The federation's regions", run_id=name
        )
        register_tables(lake, "spring_tables")

    raw_release = RawRelease.from_database(spark, "spring_tables", prefix="bronze_")
    assert raw_release.rows(REGIONS).collect() == [(1, "South", None, None)]
    assert (
        spark.catalog.getTable("spring_tables.bronze_regions").description
        == "The federation's regions"
    )
    assert (
        dict(spark.sql("SHOW TBLPROPERTIES spring_tables.bronze_regions").collect())[
            "run_id"
        ]
        == "South"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(create_scores_df(spark, (1, 0.5)), "scores").inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_locations(spark):
    unscoped_path = new_scratch_location(spark, "outside")
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: new_scratch_location(spark, "inside")
        )
        assert Folder(spark, scoped_path).exists()
    assert (
        Folder(spark, unscoped_path).exists()
        and not Folder(spark, scoped_path).exists()
    )


def test_export_with_renamed_columns_is_aligned_to_standard_schema(
    spark, tmp_path, caplog
):
    export_df = spark.createDataFrame(
        [
            ("7", 1, " mens_doubles", "dormant", "us", datetime(2024, 3, 1, 12), "x"),
            (None, 2, "?", "", "MX", None, ""),
        ],
        "`Team ID` string, id int, teamDivision string, Status string, COUNTRY string, `Start-Date` timestamp_ntz, "
        "`old.note` string",
    )
    export_df.write.parquet(str(tmp_path / "export"))

    rows = (
        read_export(spark, str(tmp_path / "export"), TEAM_EXPORT)
        .orderBy("team_id")
        .collect()
    )

    assert rows == [(None,) * 6, (7, "MENS", "INACTIVE", "USA", date(2024, 3, 1), None)]
    assert "dissolution_date" in caplog.text and "old.note" in caplog.text
    with pytest.raises(DeliveryError, match="team_id"):
        TEAM_EXPORT.align(export_df.drop("Team ID", "id"))


def test_shared_input_is_built_once_even_on_failure(spark):
    attempts = []

    class Inputs:
        @once
        def build(self):
            attempts.append(1)
            raise DeliveryError("made up for the test")

    inputs = Inputs()
    with pytest.raises(DeliveryError):
        run_concurrently(spark, inputs.build, inputs.build, inputs.build)
    assert attempts == [1]
