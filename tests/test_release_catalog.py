"""Test catalog registration of a release: table visibility, replacement and bucketing for joins."""

import re

import pytest

from rallylake.errors import PublishError
from rallylake.sources.metastore import BucketSpec, Namespace, describe_table


@pytest.fixture(scope="module", params=["messy_dir", "blank_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "key, bucketed", [("id", True), ("if(id % 3 = 0, 0, id)", False)]
)
def test_table_with_skewed_key_is_not_bucketed(spark, lake, key, bucketed):
    lake.replace("silver/slots", spark.range(3200).selectExpr(f"{key} AS key"))
    bucket_spec = BucketSpec(
        "key", BucketSpec.needed_for(3200, 100), rows_per_bucket=100
    )
    Namespace(lake).replace_table(
        "slots", lake.version("silver/slots"), buckets=bucket_spec
    )
    metadata = describe_table(spark, "release_spring.slots")
    assert (
        metadata.get("num_buckets") == (32 if bucketed else None)
        and metadata["statistics"]["num_rows"] == 3200
    )


def test_replace_table_keeps_old_table_on_failure_and_never_deletes_data(spark, lake):
    namespace = Namespace(lake, "replacements")
    original_df = lake.replace("silver/numbers", spark.range(3))
    namespace.replace_table("numbers", lake.version("silver/numbers"))
    lake.replace("silver/numbers", spark.range(5))
    with pytest.raises(Exception, match="no_such_column"):
        namespace.replace_table(
            "numbers", lake.version("silver/numbers"), keys=["no_such_column"]
        )
    assert (
        spark.sql("SHOW TABLES IN replacements").filter("NOT isTemporary").count() == 1
    )
    assert spark.table("replacements.numbers").count() == 3

    namespace.replace_table("numbers", lake.version("silver/numbers"))
    assert (spark.table("replacements.numbers").count(), original_df.count()) == (5, 3)

    spark.range(2).write.saveAsTable("replacements.managed")
    with pytest.raises(PublishError, match="managed"):
        namespace.replace_table("managed", lake.version("silver/numbers"))
    assert spark.table("replacements.managed").count() == 2
