"""Find pairs of members that co-occur in multiple groups.

Two members that share two groups form a 4-cycle in the bipartite graph of groups and members. Nodes are ranked by
degree, and a *wedge* is a path from a ``start`` through a ``middle`` to an ``end`` that both rank lower. Every 4-cycle
consists of two wedges from its highest-ranked node to the same end, and the wedge count is bounded by the sum, over all
edges, of the smaller endpoint degree (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985). A large
group is therefore traversed through its members' other groups, which avoids a self-join of its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.operators.joins import join_dimension
from rallylake.sources.scratch import materialize

MEMBERS_PER_BLOCK = 1000


def find_cooccurring_pairs(
    df: DataFrame,
    group_col: str,
    member_col: str,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return pairs ``low < high`` that share two or more groups, with ``group_count``, ``first_group``, ``last_group``.

    Null keys and duplicate rows are ignored. Candidate pairs are generated only from group intersections.
    """
    edges_df = materialize(_build_edges(df, group_col, member_col), "group-members")
    candidates_df = _generate_candidate_pairs(
        materialize(find_cycle_wedges(edges_df, block_members**2), "wedges"),
        block_members,
    )

    # Join to the lower-degree member's groups first, then semi-join against the other member's groups.
    candidate_groups_df = candidates_df.join(
        edges_df.selectExpr("member.id AS rare", "group.id AS group"), "rare"
    )
    shared_groups_df = candidate_groups_df.join(
        edges_df.selectExpr("member.id AS busy", "group.id AS group"),
        ["busy", "group"],
        "left_semi",
    )
    counts_df = shared_groups_df.groupBy(
        F.least("rare", "busy").alias("low"), F.greatest("rare", "busy").alias("high")
    ).agg(
        F.count("*").alias("group_count"),
        F.min("group").alias("first_group"),
        F.max("group").alias("last_group"),
    )
    return counts_df.filter("group_count > 1")


def find_cycle_wedges(edges_df: DataFrame, hub_degree: int) -> DataFrame:
    """Return wedges that share ``start`` and ``end`` with another wedge. ``between_groups`` is true if both are groups.

    Each end node is joined to each neighbour's list of higher-ranked neighbours; degree ordering bounds a list's length
    by the square root of the edge count. Wedges are then generated and counted per end node, so those that close no
    cycle are dropped without being shuffled. An end node with more than ``hub_degree`` edges is salted across tasks and
    keeps all its wedges, which can only start at the few other hubs.
    """
    # When a group and a member have equal degrees, the group ranks higher.
    directed_df = edges_df.selectExpr("""stack(
            2,
            true, member, group, group.degree >= member.degree,
            false, group, member, member.degree > group.degree
        ) AS (between_groups, middle, node, outranks_middle)""").withColumn(
        "via", F.col("middle.id")
    )
    join_keys = ["via", "between_groups"]
    higher_neighbours_df = (
        directed_df.filter("outranks_middle")
        .groupBy(*join_keys)
        .agg(F.collect_list("node").alias("higher"))
    )
    end_nodes_df = join_dimension(
        directed_df, higher_neighbours_df, join_keys, "inner"
    ).selectExpr(
        "between_groups",
        "middle",
        "node.id AS end",
        f"if(node.degree > {hub_degree}, pmod(xxhash64(via), ceil(node.degree / {hub_degree})), NULL) AS hub_part",
        "filter(higher, start -> start > node).id AS starts",
    )
    partition_cols = ["between_groups", "end", "hub_part"]
    partitioned_df = end_nodes_df.filter("size(starts) > 0").repartition(
        *partition_cols
    )
    wedges_df = partitioned_df.select(
        *partition_cols, "middle", F.explode("starts").alias("start")
    )
    path_counts_df = wedges_df.withColumn(
        "paths", F.count("*").over(Window.partitionBy(*partition_cols, "start"))
    )
    return path_counts_df.filter("paths > 1 OR hub_part IS NOT NULL").select(
        "between_groups", "start", "middle", "end"
    )


def generate_pairs_within_groups(
    members_df: DataFrame, block_members: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return all pairs of rows within each ``group``, as structs ``low`` and ``high`` ordered by ``member``.

    Each group is hashed into blocks, and the self-join is partitioned by block pair. The partition count is fixed
    because adaptive query execution would coalesce partitions based on their small input, ignoring their output size.
    """
    block_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.count("*") / block_members).alias("blocks")
    )
    replicated_df = join_dimension(
        members_df.selectExpr("group", "struct(* EXCEPT (group)) AS row"),
        block_counts_df,
        "group",
        "inner",
    ).selectExpr(
        "group",
        "row",
        "pmod(xxhash64(row.member), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    join_keys = ["group", "low_block", "high_block"]
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    low_df = replicated_df.toDF("group", "low", "low_block", "high_block").repartition(
        num_partitions, *join_keys
    )
    high_df = replicated_df.toDF(
        "group", "high", "high_block", "low_block"
    ).repartition(num_partitions, *join_keys)
    return (
        low_df.hint("merge")
        .join(high_df, join_keys)
        .filter("low.member < high.member")
        .select("group", "low", "high")
    )


def _build_edges(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Build edges with each node as a ``degree``/``id`` struct. Drop degree-1 nodes, which cannot be on a cycle."""
    edges_df = (
        df.select(F.col(group_col).alias("group"), F.col(member_col).alias("member"))
        .dropna()
        .distinct()
    )
    node_cols = edges_df.columns
    with_degrees_df = edges_df
    for node_col in node_cols:
        degrees_df = (
            edges_df.groupBy(node_col)
            .agg(F.count("*").alias(f"{node_col}_degree"))
            .filter(f"{node_col}_degree > 1")
        )
        with_degrees_df = join_dimension(with_degrees_df, degrees_df, node_col, "inner")
    return with_degrees_df.selectExpr(
        *(
            f"struct({node_col}_degree AS degree, {node_col} AS id) AS {node_col}"
            for node_col in node_cols
        )
    )


def _generate_candidate_pairs(wedges_df: DataFrame, block_members: int) -> DataFrame:
    """Return distinct candidate pairs of a lower-degree (``rare``) and a higher-degree (``busy``) member.

    The candidates include every pair on a 4-cycle. The middle nodes between two groups are their overlap, and any two
    of them share both groups. A group with many large overlaps would generate duplicate pairs in each, so its overlaps
    are pooled and paired once when that produces fewer pairs.
    """
    overlaps_df = wedges_df.filter("between_groups")
    separate_cost_df = (
        overlaps_df.groupBy("start", "end")
        .count()
        .groupBy("start")
        .agg(F.expr("sum(pow(count, 2)) AS apart"))
    )
    pooled_cost_df = overlaps_df.groupBy("start").agg(
        F.expr("pow(count(DISTINCT middle.id), 2) AS pooled")
    )
    members_df = join_dimension(
        overlaps_df, separate_cost_df.join(pooled_cost_df, "start"), "start", "inner"
    ).selectExpr(
        "xxhash64(start, if(pooled < apart, start, end)) AS group", "middle AS member"
    )
    overlap_pairs_df = generate_pairs_within_groups(
        materialize(members_df.distinct(), "overlaps"), block_members
    )
    endpoint_pairs_df = wedges_df.filter("NOT between_groups").select("end", "start")
    return (
        overlap_pairs_df.select("low.member.id", "high.member.id")
        .union(endpoint_pairs_df)
        .toDF("rare", "busy")
        .distinct()
    )
