"""End-to-end pipeline tests covering published tables, run logs and failure handling."""

import json
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rallylake import cli
from rallylake.gold.rating_audit import audit_ratings
from rallylake.plans import ledger
from rallylake.plans.bronze import ingest
from rallylake.plans.queries import restart_stopped_build
from rallylake.sources.catalog import REGIONS
from rallylake.sources.lake import Lake
from rallylake.sources.scratch import create_literal_df
from tests.support import collect_records, run_reference_sql


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return tmp_path_factory.mktemp("refreshed")


def read_log_records(lake, name):
    return collect_records(lake.read_log(name).drop("run_id"))


def test_rerun_completes_failed_build(spark, small_dir):
    entities = ("batches", "regions", "players", "assessments")
    counts = [
        len(run_reference_sql(small_dir, f"accepted_{entity}")) for entity in entities
    ]
    first_attempt = zip(
        entities,
        ("SUCCEEDED", "SUCCEEDED", "FAILED", "SKIPPED"),
        (*counts[:2], None, None),
    )

    assert set(restart_stopped_build(spark, small_dir).collect()) == {
        *(
            (1, f"conform_{entity}", status, "FAILED", count, False)
            for entity, status, count in first_attempt
        ),
        *(
            (2, f"conform_{entity}", "SUCCEEDED", "SUCCEEDED", count, True)
            for entity, count in zip(entities, counts)
        ),
    }


def test_ledger_upsert_updates_only_open_records(spark, lake):
    def upsert_runs(*rows):
        return ledger.record_runs(
            lake, create_literal_df(spark, rows, "run_id string, status string")
        )

    upsert_runs(("open", "STARTED"), ("closed", "FAILED"), ("busy", "STARTED"))
    merged_df = upsert_runs(
        ("open", "SUCCEEDED"), ("closed", "SUCCEEDED"), ("new", "SUCCEEDED")
    )

    assert sorted(merged_df.select("run_id", "status", "outcome").collect()) == [
        ("busy", "STARTED", "UNCHANGED"),
        ("closed", "FAILED", "UNCHANGED"),
        ("closed", "SUCCEEDED", "INSERTED"),
        ("new", "SUCCEEDED", "INSERTED"),
        ("open", "SUCCEEDED", "UPDATED"),
    ]
    with pytest.raises(PySparkException, match="no status"):
        upsert_runs(("busy", None))
    assert lake.read(ledger.LEDGER_TABLE).count() == 5


def test_cli_rerun_does_not_duplicate_rows(spark, small_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path), "--release", "winter"]
    assert cli.main(["gold", *output_args]) == cli.JOB_FAILED
    assert (
        cli.main(["inventory", "--source", str(tmp_path), *output_args])
        == cli.CHECK_FAILED
    )
    lake = Lake(spark, str(tmp_path), "winter")
    ingest(lake, small_dir, [REGIONS])

    assert cli.main(["bronze", "--source", small_dir, *output_args]) == 0

    assert "MATCHED" in capsys.readouterr().out
    assert (
        lake.read("bronze/regions").count()
        == pq.read_metadata(f"{small_dir}/regions.parquet").num_rows
    )
