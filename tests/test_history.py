"""Test publishing logs to the catalog and deriving table history from them."""

import pytest

from rallylake import cli
from rallylake.errors import PublishError
from rallylake.plans.history import publish_logs, table_history
from rallylake.plans.runs import Run
from rallylake.sources.logs import LogSpec
from rallylake.sources.metastore import Namespace
from rallylake.sources.scratch import create_literal_df

CHECKS_LOG = LogSpec("checks", "rule string, failed bigint", required=("rule",))


def append(lake, run_id, *rows, log=CHECKS_LOG):
    lake.append_log(log, create_literal_df(lake.spark, rows, log.fields), run_id)


def read_sorted_rows(session, table_name):
    return sorted(map(tuple, session.table(table_name).collect()))


def test_appends_are_visible_in_catalog_without_republishing(spark, lake):
    append(lake, "one", ("a", 1))
    view = publish_logs(Namespace(lake, "growing"))["checks"]
    reader_session = spark.newSession()
    assert read_sorted_rows(reader_session, "growing.log_checks") == [("a", 1, "one")]

    append(lake, "two", ("b", None))
    assert read_sorted_rows(spark.newSession(), view) == [
        ("a", 1, "one"),
        ("b", None, "two"),
    ]
    reader_session.catalog.refreshTable("growing.log_checks_files")
    assert len(read_sorted_rows(reader_session, view)) == 2


def test_added_column_is_visible_after_republishing(spark, lake):
    namespace = Namespace(lake, "widening", keep_current=True)
    append(lake, "old", ("a", 1))
    view = publish_logs(namespace)["checks"]
    append(lake, "new", ("b", 2, 20), log=CHECKS_LOG.with_optional("evaluated bigint"))
    assert read_sorted_rows(spark.newSession(), view) == [
        ("a", 1, "old"),
        ("b", 2, "new"),
    ]

    publish_logs(namespace)
    assert read_sorted_rows(spark.newSession(), view) == [
        ("a", 1, None, "old"),
        ("b", 2, 20, "new"),
    ]


def test_view_ignores_staged_files_and_prunes_run_partitions(spark, lake, tmp_path):
    for run_id in ("one", "two"):
        append(lake, run_id, ("a", 1))
    create_literal_df(spark, [("unchecked", 0)], CHECKS_LOG.fields).write.parquet(
        lake.log(CHECKS_LOG).folder.child("_draft-1")
    )
    view = publish_logs(Namespace(lake, "pruned"))["checks"]
    assert len(read_sorted_rows(spark, view)) == 2

    for file in tmp_path.glob("lake/spring/logs/checks/run_id=two/*/*.parquet"):
        file.write_text("made up for the test: this is not Parquet")
    assert spark.newSession().table(view).filter("run_id = 'one'").collect() == [
        ("a", 1, "one")
    ]


def test_history_reports_row_count_and_schema_changes_between_builds(spark, lake):
    def run_build(row_count, *columns, fail_after_publish=False):
        with Run(
            lake,
            "load",
            ["gold/things", "gold/others"] if fail_after_publish else ["gold/things"],
        ) as run:
            run.publish(
                "gold/things",
                spark.range(row_count).selectExpr("id", *columns),
                ["id"],
                "Things",
            )
            if fail_after_publish:
                run.publish(
                    "gold/others",
                    spark.range(2).selectExpr("0 AS id"),
                    ["id"],
                    "Repeated keys",
                )
            run.log_schemas()

    run_build(5, "1 AS size", "'x' AS kind")
    with pytest.raises(PublishError):
        run_build(3, "1L AS size", fail_after_publish=True)
    run_build(4, "1L AS size", "'x' AS b", "'x' AS a")
    run_build(4, "'x' AS a", "'x' AS b", "1L AS size")

    assert sorted(
        table_history(lake, "builds").drop("run_id", "finished_at").collect()
    ) == [
        ("gold/things", 1, 5, None, None, None, None, "load"),
        ("gold/things", 2, 3, -2, None, None, None, "load"),
        ("gold/things", 3, 4, 1, "a,b", "kind", "size", "load"),
        ("gold/things", 4, 4, 0, "", "", "", "load"),
    ]


def test_history_is_empty_without_runs(spark, tmp_path, capsys):
    assert cli.main(["history", "--output", str(tmp_path), "--release", "unused"]) == 0
    assert (
        "retyped_columns" in capsys.readouterr().out
        and spark.table("release_unused.table_history").isEmpty()
    )
