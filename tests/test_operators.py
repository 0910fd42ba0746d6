"""Test generic operators against brute-force results on skewed data spread over many partitions."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rallylake.operators import id_sets, keys, ordering, percentiles, periods
from rallylake.operators.components import connected_components
from rallylake.operators.dedupe import select_best_rows, flag_best_rows
from rallylake.operators.metrics import classification_metrics
from rallylake.operators.pairs import (
    find_cooccurring_pairs,
    generate_pairs_within_groups,
)
from rallylake.operators.percentiles import (
    distinct_percentiles,
    medians_before_cutoffs,
    rank_percentiles,
    weighted_medians,
)
from rallylake.sources.scratch import create_literal_df
from tests.support import (
    assert_same_rows,
    force_shuffle_partitions,
    collect_records,
    settings,
    measure_shuffle_writes,
)


@pytest.fixture(autouse=True)
def spread_out(spark):
    with force_shuffle_partitions(spark):
        yield


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def skewed(spark, rng):
    """Most rows are in one group, and most of those share one value. Group 9 has a single row."""
    rows = [
        (
            n,
            rng.choice([1, 1, 1, 1, 2, 3]),
            rng.choice([None, 5, 5, 5, rng.randint(0, 9)]),
        )
        for n in range(300)
    ]
    return create_literal_df(
        spark, [*rows, (300, 9, None)], "id bigint, grp int, value int"
    )


def test_window_measures_match_native_window_functions(skewed):
    order = [F.asc_nulls_first("value"), "id"]
    actual_df = ordering.with_window_measures(
        skewed,
        ["grp"],
        order,
        number=ordering.RowNumber(),
        rank=ordering.Rank("value"),
        dense=ordering.DenseRank("value"),
        distinct=ordering.DistinctCount("value"),
        before=ordering.SumBefore("value"),
        total=ordering.GroupSum("id"),
        highest=ordering.MaxBefore("id"),
        first=ordering.First("id"),
        previous=ordering.Previous("id"),
        following=ordering.Next("id"),
    )

    group_window = Window.partitionBy("grp")
    row_window = group_window.orderBy(*order)
    rank_window = group_window.orderBy(order[0])
    preceding_window = row_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "number": F.row_number().over(row_window),
            "rank": F.rank().over(rank_window),
            "dense": F.dense_rank().over(rank_window),
            "distinct": F.size(F.collect_set(F.struct("value")).over(group_window)),
            "before": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            "total": F.sum("id").over(group_window),
            "highest": F.max("id").over(preceding_window),
            "first": F.first("id").over(row_window),
            "previous": F.lag("id").over(row_window),
            "following": F.lead("id").over(row_window),
        }
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_rows_are_numbered_across_partitions(skewed):
    numbered_df, count = ordering.add_global_row_number(
        skewed, [F.desc("id")], "number"
    )
    assert count == 301
    assert all(row["number"] == 301 - row["id"] for row in collect_records(numbered_df))

    empty_df, count = ordering.add_global_row_number(
        skewed.filter("false"), ["id"], "number"
    )
    assert (collect_records(empty_df), count) == ([], 0)


def test_distinct_and_rank_percentiles_match_brute_force(skewed):
    scores_df = skewed.selectExpr("grp", "id", "double(value) AS score")
    peers = defaultdict(list)
    for row in collect_records(scores_df):
        peers[row["grp"]].append(row["score"])

    def compute_distinct_percentile(group, score):
        values = sorted({peer for peer in peers[group] if peer is not None})
        return None if score is None else 100 * values.index(score) / (len(values) - 1)

    def compute_rank_percentile(group, score):
        if len(peers[group]) == 1:
            return 100.0
        lower = [
            peer
            for peer in peers[group]
            if score is not None and (peer is None or peer < score)
        ]
        return None if score is None else 100 * len(lower) / (len(peers[group]) - 1)

    for operator, brute_force in (
        (distinct_percentiles, compute_distinct_percentile),
        (rank_percentiles, compute_rank_percentile),
    ):
        expected = [
            {**row, "score": brute_force(row["grp"], row["score"])}
            for row in collect_records(scores_df)
        ]
        assert_same_rows(
            collect_records(operator(scores_df, ["grp"], "id", ["score"])), expected
        )


def test_medians_are_exact(spark, rng):
    samples = {
        size: [float(rng.randint(0, 30)) for _ in range(size)]
        for size in (1, 2, 7, 200)
    }
    df = create_literal_df(
        spark,
        [(size, value) for size in samples for value in samples[size]],
        "grp int, value double",
    )
    medians_df = weighted_medians(
        df.groupBy("grp", "value").count(), ["grp"], "value", "count"
    )
    assert dict(medians_df.collect()) == {
        size: statistics.median(values) for size, values in samples.items()
    }


def test_deduplication_prefers_fewest_nulls_then_lowest_values(spark, rng):
    texts = [None, "a", "B", "é", "𝒜", "Ａ"]
    ids = [rng.choice([None, 1, 1, 1, rng.randint(2, 40)]) for _ in range(300)]
    rows = {(key, rng.choice(texts), rng.choice([None, 9, 10])) for key in ids}
    df = create_literal_df(spark, rows, "id bigint, text string, number int")

    def deduplicate(candidates):
        ranked = sorted(
            candidates,
            key=lambda row: (
                row.count(None),
                [(value is None, value or 0) for value in row[1:]],
            ),
        )
        return {
            next(row for row in ranked if row[0] == key)
            for key in {row[0] for row in ranked} - {None}
        }

    assert set(
        select_best_rows(df.union(df), "id", ["text", "number"]).collect()
    ) == deduplicate(rows)

    flagged_df = flag_best_rows(
        df,
        "id",
        ["text", "number"],
        F.expr("id IS NOT NULL AND NOT text <=> 'B'"),
        "best",
    )
    best_rows = deduplicate(row for row in rows if row[1] != "B")
    assert sorted(map(repr, map(tuple, flagged_df.collect()))) == sorted(
        repr((*row, row in best_rows)) for row in rows
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_sparse_graphs(
    spark, rng, links_per_task
):
    chain_edges = [(0, n, n + 1) for n in range(150)]
    star_edges = [(0, -(2**63), 2**63 - 1 - n) for n in range(100)]
    sparse_edges = [(1, rng.randrange(120), rng.randrange(120)) for _ in range(50)]
    expected = {}
    for scope, a, b in chain_edges + star_edges + sparse_edges:
        merged = frozenset().union(
            *(expected.get((scope, node), {(scope, node)}) for node in (a, b))
        )
        expected.update(dict.fromkeys(merged, merged))

    edges_df = create_literal_df(
        spark, chain_edges + star_edges + sparse_edges, "scope long, a long, b long"
    ).repartition(5)
    labels = connected_components(edges_df, links_per_task).collect()

    actual = defaultdict(set)
    for scope, node, component in labels:
        actual[scope, component].add((scope, node))
    assert len(labels) == len(expected)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_large_group_pairs_are_distributed_across_partitions(spark):
    pairs_df = generate_pairs_within_groups(
        spark.range(200).selectExpr("0 AS group", "id AS member"), block_members=20
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200 * 199 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_medians_use_only_periods_before_each_cutoff(spark, rng):
    months = [date(2024, month, 1) for month in range(1, 13)]
    rows = [
        (month, rng.choice([None, 5.0, rng.random() * month.month]))
        for month in rng.choices(months, k=300)
    ]
    medians = medians_before_cutoffs(
        create_literal_df(spark, rows, "month date, value double"),
        "month",
        "value",
        months,
    )
    assert medians == {
        cutoff: statistics.median(
            value for month, value in rows if month < cutoff and value is not None
        )
        for cutoff in months[1:]
    }


def test_cooccurring_pairs_handle_large_groups(spark, rng):
    rows = (
        [(0, member) for member in range(60)]
        + [(1, member) for member in range(50, 90)]
        + [(None, 1), (2, None)]
    )
    rows += [
        (group, rng.choice([0, rng.randrange(90)]))
        for group in range(2, 80)
        for _ in range(3)
    ]
    groups_by_pair = defaultdict(set)
    for (group, a), (other_group, b) in combinations(
        sorted({row for row in rows if None not in row}), 2
    ):
        if group == other_group:
            groups_by_pair[a, b].add(group)

    memberships_df = create_literal_df(spark, rows, "team bigint, player bigint")
    actual = find_cooccurring_pairs(
        memberships_df, "team", "player", block_members=4
    ).collect()

    expected = [
        (*pair, len(groups), min(groups), max(groups))
        for pair, groups in groups_by_pair.items()
        if len(groups) > 1
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "teams, players, density, block_members",
    [(40, 40, 0.08, 1000), (12, 12, 0.9, 1000), (60, 9, 0.3, 2), (7, 70, 0.4, 3)],
)
def test_cooccurring_pairs_match_brute_force(
    spark, rng, teams, players, density, block_members
):
    rosters = {
        team: [player for player in range(-3, players) if rng.random() < density]
        for team in range(-3, teams)
    }
    teams_by_pair = defaultdict(list)
    for team, roster in rosters.items():
        for pair in combinations(roster, 2):
            teams_by_pair[pair].append(team)

    memberships = [
        (team, player) for team, roster in rosters.items() for player in roster
    ]
    memberships_df = create_literal_df(spark, memberships * 2, "team long, player long")
    actual = find_cooccurring_pairs(
        memberships_df, "team", "player", block_members
    ).collect()
    assert sorted(actual) == sorted(
        (*pair, len(ids), ids[0], ids[-1])
        for pair, ids in teams_by_pair.items()
        if ids[1:]
    )


def test_team_grid_has_no_cooccurring_pairs_and_avoids_shuffling_pairs(spark):
    grid_df = spark.range(200 * 200).selectExpr(
        "id AS player", "explode(array(id DIV 200, 200 + id % 200)) AS team"
    )
    pairs, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: find_cooccurring_pairs(grid_df, "team", "player").collect()
    )
    assert (
        pairs == [] and shuffled_rows < 8 * 80_000
    ), "the teams hold 8 million pairs, but only 80,000 memberships"


def test_bitmaps_count_negative_extreme_and_duplicate_ids_exactly(spark, rng):
    edge_cases = [None, 0, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63)]
    rows = [
        (
            rng.randrange(3),
            rng.choice([*edge_cases, rng.randint(-200, 200), rng.getrandbits(62)]),
        )
        for _ in range(2000)
    ]
    all_ids_df, excluded_ids_df = (
        id_sets.build_id_set(
            create_literal_df(spark, subset, "part int, id long"), "id", ["part"]
        )
        for subset in (rows, rows[:40])
    )
    expected = {
        part: {key for row_part, key in rows if row_part == part} - {None}
        for part in range(3)
    }
    assert dict(id_sets.count_distinct_ids(all_ids_df, ["part"]).collect()) == {
        part: len(ids) for part, ids in expected.items()
    }
    assert dict(
        id_sets.count_distinct_ids(
            id_sets.set_difference(all_ids_df, excluded_ids_df, ["part"]), ["part"]
        ).collect()
    ) == {
        part: len(ids - {key for row_part, key in rows[:40] if row_part == part})
        for part, ids in expected.items()
    }


@pytest.mark.parametrize("broadcast_words", [id_sets.MAX_BROADCAST_WORDS, 0])
def test_bitmap_orphan_counts_match_join_based_counts(spark, broadcast_words):
    foreign_key_expr = "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN -1000 ELSE id DIV 2 - 50000 END AS id"
    references_df = spark.range(300_000).selectExpr(
        "0 AS relation", "0 AS parent", foreign_key_expr
    )
    parents_df = spark.range(-50_000, 100_000).selectExpr(
        "0 AS parent", "if(id % 1000 = 0, NULL, id) AS id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected, _, join_bytes = measure_shuffle_writes(
            spark,
            keys.count_orphan_rows(references_df, ["id"], parents_df, ["id"]).first,
        )
        actual, _, bitmap_bytes = measure_shuffle_writes(
            spark,
            lambda: id_sets.count_orphans(
                references_df, parents_df, broadcast_words
            ).first(),
        )
    assert (
        actual[1:4] == expected
        and expected.orphan_keys > 100
        and actual.least_key < 0 < actual.greatest_key
    )
    assert bitmap_bytes < (join_bytes / 10 if broadcast_words else 2 * join_bytes)


@pytest.mark.parametrize("size", [0, 1, 2, 301])
def test_percentiles_use_linear_interpolation(spark, rng, size):
    values = [rng.choice([1.0, 1.0, rng.uniform(-5, 5)]) for _ in range(size)]
    df = create_literal_df(
        spark, [(value,) for value in (*values, None)], "value double"
    )
    actual = percentiles.interpolated_percentiles(
        df, "value", low=0.0, middle=0.5, high=0.99, top=1.0
    ).first()
    assert actual == pytest.approx(
        (size, *np.quantile(values, [0, 0.5, 0.99, 1])) if size else (0, *[None] * 4)
    )


def test_resolves_owners_by_day(spark, rng):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(30)]
    rows = [
        (rng.randrange(4), rng.randint(-1, 2), *rng.choices([None, *days], k=2))
        for _ in range(40)
    ]
    ownership_df = create_literal_df(
        spark, rows, "court int, owner bigint, since date, till date"
    )
    court_days_df = create_literal_df(
        spark,
        [(court, day) for court in range(5) for day in days],
        "court int, day date",
    )

    merged_df = periods.merge_periods(ownership_df, ["court", "owner"], "since", "till")
    actual = collect_records(
        periods.resolve_owners_by_day(
            merged_df, court_days_df.union(court_days_df), ["court"], "owner"
        )
    )

    assert len(actual) == 150
    for row in actual:
        owners = {
            owner
            for court, owner, start_date, end_date in rows
            if court == row["court"]
            and (start_date or date.min) <= row["day"] <= (end_date or date.max)
        }
        assert (row["owner_count"], row["sole_owner"]) == (
            len(owners),
            min(owners) if len(owners) == 1 else None,
        )


def test_flags_overlaps_between_non_consecutive_periods(spark):
    month_ranges = [(1, 12), (2, 3), (6, 7), (None, 1)]
    rows = [
        (n, 1, *(month and date(2024, month, 1) for month in period))
        for n, period in enumerate(month_ranges)
    ]
    df = create_literal_df(spark, rows, "id int, team int, since date, till date")
    flags = (
        periods.flag_overlaps(df, ["team"], "since", "till", "id")
        .orderBy("id")
        .collect()
    )
    assert [row[-2:] for row in flags] == [
        (True, True),
        (True, True),
        (False, True),
        (False, False),
    ]


def test_key_checks_count_nulls_duplicates_and_orphans(spark):
    df = create_literal_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a"), (2, None)],
        "x int, y string",
    )
    parents_df = create_literal_df(
        spark, [(1, "b"), (1, "b"), (None, "a")], "p int, q string"
    )
    assert keys.compute_key_stats(df, ["x", "y"]).first() == (6, 3, 1, 2)
    assert keys.sample_invalid_keys(df, ["x", "y"]) == "None:a,1:a,2:None"
    assert keys.count_orphan_rows(df, ["x", "y"], parents_df, ["p", "q"]).first() == (
        3,
        2,
        1,
    )
    assert keys.count_orphan_rows(
        df, ["x", "y"], parents_df, ["p", "q"], skip_nulls=False
    ).first() == (6, 5, 3)


def test_failure_samples_are_the_ten_smallest_keys(spark):
    rows = [("many", key, True) for key in [None, 2, 2, *range(100, 3, -1)]] + [
        ("many", 1, None),
        ("none", 1, False),
    ]
    counts_df = keys.count_failures(
        create_literal_df(spark, rows, "rule string, key bigint, failed boolean"),
        ["rule"],
    )
    assert sorted(counts_df.collect()) == [
        ("many", 101, 100, "2,2,4,5,6,7,8,9,10,11"),
        ("none", 1, 0, ""),
    ]


def test_auc_counts_ties_as_half(spark, rng):
    rows = [
        ("mixed", rng.choice([0.0, 0.5, 0.5, 1.0, rng.random()]), rng.random() < 0.4)
        for _ in range(200)
    ]
    df = create_literal_df(
        spark, [*rows, ("losses", 0.2, False)], "grp string, chance double, won boolean"
    )
    pairwise_scores = [
        (pos > neg) + (pos == neg) / 2
        for _, pos, pos_label in rows
        if pos_label
        for _, neg, neg_label in rows
        if not neg_label
    ]

    metrics_df = classification_metrics(
        df, ["grp"], "chance", "won", F.col("chance") >= 0.5
    )
    losses, mixed = metrics_df.orderBy("grp").collect()

    assert mixed.roc_auc == pytest.approx(statistics.mean(pairwise_scores))
    assert mixed.log_loss < float("inf")
    assert (
        losses.roc_auc,
        losses.precision_score,
        losses.recall_score,
        losses.f1_score,
    ) == (None, 0, 0, 0)
    assert (losses.accuracy, losses.brier_score) == (1, pytest.approx(0.04))
