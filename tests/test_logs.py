"""Test log schema enforcement and atomic, idempotent appends."""

from datetime import datetime, timezone

import pytest

from rallylake.concurrency import map_concurrently
from rallylake.errors import LogSchemaError, MissingTableError, RallylakeError
from rallylake.plans import ledger
from rallylake.plans.runs import QUALITY_RESULTS, Run
from rallylake.sources.lake import Lake
from rallylake.sources.logs import LogSpec, StoredLog
from rallylake.sources.scratch import create_literal_df
from tests.support import settings

CHECKS_LOG = LogSpec("checks", "rule string, failed bigint", required=("rule",))


def create_checks_df(spark, *rows, schema=CHECKS_LOG.fields):
    return create_literal_df(spark, rows, schema)


def stored(lake, log=CHECKS_LOG):
    return sorted(map(tuple, lake.read_log(log).collect()), key=repr)


def test_fields_are_aligned_by_name(spark, lake):
    reordered_df = create_checks_df(
        spark, ("dropped", 1, "a"), schema="note string, FAILED bigint, rule string"
    )
    assert lake.append_log(CHECKS_LOG, reordered_df, "one").collect() == [("a", 1)]
    lake.append_log(
        CHECKS_LOG, create_checks_df(spark, ("b",), schema="rule string"), "two"
    )
    lake.append_log(CHECKS_LOG, spark.sql("SELECT 'c' AS rule, NULL AS failed"), "two")

    assert stored(lake) == [("a", 1, "one"), ("b", None, "two"), ("c", None, "two")]
    assert lake.read_log(CHECKS_LOG, "one").collect() == [("a", 1, "one")]
    assert lake.read_log(CHECKS_LOG, "never").collect() == []


def test_schema_evolution_persists_across_runs(spark, lake, tmp_path):
    evolved_spec = CHECKS_LOG.with_optional("evaluated bigint")
    lake.append_log(
        CHECKS_LOG,
        create_checks_df(spark, ("a", 1, 10), schema=evolved_spec.fields),
        "old",
    )
    lake.append_log(
        evolved_spec,
        create_checks_df(spark, ("b", 2, 20), schema=evolved_spec.fields),
        "new",
    )
    lake.append_log(
        CHECKS_LOG,
        create_checks_df(spark, ("c", 3, 30), schema=evolved_spec.fields),
        "old",
    )

    reopened_lake = Lake(spark, str(tmp_path / "lake"), lake.release)
    assert reopened_lake.log("checks").schema() == evolved_spec.schema
    assert stored(reopened_lake, "checks") == [
        ("a", 1, None, "old"),
        ("b", 2, 20, "new"),
        ("c", 3, 30, "old"),
    ]


@pytest.mark.parametrize(
    "rows, schema, field",
    [
        ([("b", 2), (None, 3)], CHECKS_LOG.fields, "rule"),
        ([(2,)], "failed bigint", "rule"),
        ([("b", "2")], "rule string, failed string", "failed"),
        ([("b", 2)], "rule string, failed int", "failed"),
    ],
)
def test_invalid_append_is_rejected_without_partial_writes(
    spark, lake, tmp_path, rows, schema, field
):
    lake.append_log(CHECKS_LOG, create_checks_df(spark, ("a", 1)), "sound")
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(LogSchemaError, match=field) as exc_info:
        lake.append_log(
            CHECKS_LOG,
            create_checks_df(spark, *rows, schema=schema).repartition(2),
            "faulty",
        )
    assert exc_info.value.field == field
    assert set(tmp_path.rglob("*")) == files_before and stored(lake) == [
        ("a", 1, "sound")
    ]


@pytest.mark.parametrize(
    "declared, field",
    [
        (LogSpec("checks", "rule string, failed double"), "failed"),
        (LogSpec("checks", CHECKS_LOG.fields, ("rule", "failed")), "failed"),
        (LogSpec("checks", "rule string, owner string", ("owner",)), "owner"),
        (LogSpec("checks", "rule string", ("owner",)), "owner"),
        (CHECKS_LOG.with_optional("run_id string"), "run_id"),
        (CHECKS_LOG.with_optional("note string, NOTE int"), "note"),
    ],
)
def test_rejects_incompatible_schema_changes(spark, lake, declared, field):
    lake.append_log(CHECKS_LOG, create_checks_df(spark, ("a", None)), "old")
    with pytest.raises(LogSchemaError, match=field):
        lake.append_log(
            declared, create_checks_df(spark, schema=declared.fields), "new"
        )
    assert lake.log(CHECKS_LOG).schema() == CHECKS_LOG.schema


@pytest.mark.parametrize(
    "row", [("b", 2, 20), (None, 2, "20")], ids=["another type", "a null rule"]
)
def test_rejected_append_does_not_persist_schema_changes(spark, lake, tmp_path, row):
    lake.append_log(CHECKS_LOG, create_checks_df(spark, ("a", 1)), "old")
    incorrect_spec = CHECKS_LOG.with_optional("evaluated string")
    correct_spec = CHECKS_LOG.with_optional("evaluated bigint")
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(LogSchemaError):
        lake.append_log(
            incorrect_spec,
            create_checks_df(
                spark, row, schema=(correct_spec if row[0] else incorrect_spec).fields
            ),
            "new",
        )
    assert set(tmp_path.rglob("*")) == files_before

    lake.append_log(
        correct_spec,
        create_checks_df(spark, ("b", 2, 20), schema=correct_spec.fields),
        "new",
    )
    assert stored(lake) == [("a", 1, None, "old"), ("b", 2, 20, "new")]


def test_duplicate_column_raises_error_with_column_name(spark, lake):
    with pytest.raises(LogSchemaError, match="failed"):
        lake.append_log(
            CHECKS_LOG,
            spark.sql("SELECT 'a' AS rule, 1L AS failed, 2L AS FAILED"),
            "one",
        )
    assert lake.log(CHECKS_LOG).schema() is None


def test_append_validates_against_concurrently_declared_schema(
    spark, lake, monkeypatch
):
    log = lake.log(CHECKS_LOG)

    def declare_after_concurrent_writer(declared):
        StoredLog.declare(log, CHECKS_LOG.schema)
        return StoredLog.declare(log, declared)

    monkeypatch.setattr(log, "declare", declare_after_concurrent_writer)
    with pytest.raises(LogSchemaError, match="rule"):
        log.append(
            LogSpec("checks", CHECKS_LOG.fields).schema,
            create_checks_df(spark, (None, 1)),
            "lenient",
        )
    assert stored(lake) == []


def test_append_is_idempotent_per_run(spark, lake):
    rows = [("a", 1), ("a", 1), ("b", None)]
    lake.append_log(CHECKS_LOG, create_checks_df(spark, *rows), "one")
    retried_df = lake.append_log(
        CHECKS_LOG.with_optional("note string"),
        create_checks_df(spark, *rows[::-1]).repartition(3),
        "one",
    )
    assert retried_df.count() == lake.read_log(CHECKS_LOG).count() == 3

    lake.append_log(CHECKS_LOG, create_checks_df(spark, *rows[1:]), "one")
    lake.append_log(CHECKS_LOG, create_checks_df(spark, *rows), "two")
    assert dict(lake.read_log(CHECKS_LOG).groupBy("run_id").count().collect()) == {
        "one": 5,
        "two": 3,
    }


def test_append_deduplication_uses_microsecond_precision_and_ignores_time_zone(
    spark, lake
):
    ticks_spec = LogSpec("ticks", "at timestamp")
    for microsecond, session_tz in ((1, "UTC"), (2, "UTC"), (2, "Asia/Tokyo")):
        with settings(spark, {"spark.sql.session.timeZone": session_tz}):
            timestamp = datetime(
                2024, 1, 1, microsecond=microsecond, tzinfo=timezone.utc
            )
            lake.append_log(
                ticks_spec,
                create_checks_df(spark, (timestamp,), schema=ticks_spec.fields),
                "run",
            )
    assert lake.read_log(ticks_spec).count() == 2


def test_runs_can_evolve_schema_and_append_concurrently(spark, lake):
    def append(index: int) -> None:
        spec = CHECKS_LOG.with_optional(f"own_{index % 4} int")
        lake.append_log(
            spec,
            create_checks_df(spark, ("a", 0, 1), schema=spec.fields),
            f"run-{index % 4}",
        )

    map_concurrently(spark, append, range(8))
    log_df = lake.read_log(CHECKS_LOG)
    assert log_df.selectExpr(
        "count(*)", *(f"sum(own_{index})" for index in range(4))
    ).first() == (4, 1, 1, 1, 1)


def test_legacy_records_without_declared_schema_remain_readable(spark, lake):
    create_checks_df(spark, ("a",), schema="rule string").write.parquet(
        lake.folder.child("logs/checks/run_id=old")
    )
    assert stored(lake) == [("a", "old")]
    lake.append_log(CHECKS_LOG, create_checks_df(spark, ("b", 2)), "new")
    assert stored(lake) == [("a", None, "old"), ("b", 2, "new")]
    assert sorted(spark.sql(lake.log(CHECKS_LOG).query("new", "old")).collect()) == [
        ("a", "old"),
        ("b", "new"),
    ]


def test_raises_on_missing_log_or_path_traversal_in_run_id(spark, lake):
    with pytest.raises(MissingTableError):
        lake.read_log(CHECKS_LOG)
    with pytest.raises(RallylakeError, match="Run id"):
        lake.append_log(CHECKS_LOG, create_checks_df(spark), "../elsewhere")


def test_pipeline_logs_and_ledger_enforce_schema(spark, lake):
    with pytest.raises(LogSchemaError, match="severity"), Run(lake, "load") as run:
        run.log(
            QUALITY_RESULTS,
            spark.sql("SELECT 'load' AS job, 'BAD' AS verdict, 1L AS failed_rows"),
        )
    assert "severity" in lake.read(ledger.LEDGER_TABLE).first().error
    with pytest.raises(LogSchemaError, match="row_count"):
        ledger.record_runs(
            lake,
            spark.sql("SELECT 'a' AS run_id, 'STARTED' AS status, '7' AS row_count"),
        )
