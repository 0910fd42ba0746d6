"""Test the on-disk size of stored tables."""

from rallylake.functions.hashing import surrogate_key
from rallylake.sources.monthly import MonthlyTable
from rallylake.sources.scratch import materialize


def test_surrogate_keys_use_32_to_40_bytes_per_row(spark, lake, tmp_path):
    lake.replace(
        "silver/keys",
        spark.range(20_000, numPartitions=1).select(surrogate_key("id").alias("key")),
    )
    assert (
        32 * 20_000
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 40 * 20_000
    )


def test_monthly_table_hash_keys_use_32_to_40_bytes_per_row(spark, lake, tmp_path):
    keys_df = spark.range(20_000).selectExpr(
        "sha2(string(id), 256) AS key", "DATE '2024-05-06' AS day"
    )
    MonthlyTable(lake, "gold/keys", ["key"], "day", "month", "Keys").restate(keys_df)
    assert (
        32 * 20_000
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 40 * 20_000
    )


def test_ascending_ids_use_under_one_byte_per_row_in_lake_and_scratch_tables(
    spark, lake
):
    ids_df = spark.range(100_000, numPartitions=1).selectExpr(
        "10000000000 + 4 * id + pmod(hash(id), 4) AS id"
    )
    for stored_df in (lake.replace("gold/ids", ids_df), materialize(ids_df, "ids")):
        assert stored_df.select("_metadata.file_size").first()[0] < 50_000
        assert stored_df.toArrow()["id"].equals(ids_df.toArrow()["id"])
