"""Test how matches are partitioned when finding connected components of players."""

from pyspark.sql import functions as F

from rallylake.gold import replay
from rallylake.operators.components import connected_components
from tests.support import force_shuffle_partitions


def test_recurring_opponents_are_not_duplicated_across_partitions(spark, monkeypatch):
    partition_vertex_counts = []

    def spy_connected_components(edges_df):
        partition_vertex_counts.append(
            edges_df.select(F.spark_partition_id(), "b").distinct().count()
        )
        return connected_components(edges_df)

    monkeypatch.setattr(replay, "connected_components", spy_connected_components)
    players_expr = (
        "transform(sequence(0, 3), seat -> xxhash64(id % 500, seat)) AS players"
    )
    with force_shuffle_partitions(spark):
        component_rows = replay.find_connected_components(
            spark.range(4000, numPartitions=8).selectExpr("0L AS step", players_expr)
        ).collect()
    assert (
        len(component_rows) == 2000
        and len({row.group for row in component_rows}) == 500
    )
    assert partition_vertex_counts == [1500]
