"""Mine (anchor, positive, hard negative) triplets for contrastive learning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.llm.vertical_scan import BLOCK_COMPONENTS, MAX_SCORE, top_k_in_windows
from rallylake.llm.workspace import deduplicate_by_id, workspace


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Each component ``x`` is quantised to ``floor(scale * x)`` for machine-independent integer scores.

    A negative must score between ``floor_percent`` and ``ceiling_percent`` of its positive's score. Lower-scoring
    negatives provide little training signal, and higher-scoring ones are likely false negatives.
    """

    positives: int = 5
    negatives: int = 3
    floor_percent: int = 50
    ceiling_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.floor_percent <= self.ceiling_percent
        ):
            raise ValueError(
                "Counts and scale must be positive, and the floor must lie between 0 and the ceiling."
            )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find each anchor's top same-label positives, then the top other-label negatives in each positive's score window.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Scores are inner products with the anchor, with ties broken by the smaller id. The search is exact: every anchor is
    compared with every row, so the cost is O(anchors * rows).

    Rows are excluded if the id, label or vector is null, or if any component is null or non-finite. Scaled components
    and scores are 64-bit integers: a component that overflows is treated as infinite, and a pair whose score overflows
    is skipped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored. No rows are returned for anchors without positives, positives without negatives in their
    window, or empty input.
    """
    with workspace(vectors.sparkSession) as work:
        inputs = vectors.select(
            id_column, vector_column, F.col(label_column).cast("string"), is_anchor
        )
        inputs = deduplicate_by_id(
            inputs.toDF("id", "vector", "label", "anchor"), "id", "vector"
        )
        corpus = work.store(
            _quantise_vectors(inputs, config.scale).withColumn("corpus", F.lit(0)),
            "vectors",
        )
        anchors = work.store(corpus.filter("anchor"), "anchors")

        unbounded_window = f"array(named_struct('floor', -{MAX_SCORE}, 'ceiling', {MAX_SCORE})) AS windows"
        positive_exprs = "id", "vector", "label AS scope", "id AS tag"
        positives = top_k_in_windows(
            corpus.selectExpr(*positive_exprs),
            anchors.selectExpr(*positive_exprs, unbounded_window),
            config.positives,
            block_components,
        )
        queries = work.store(
            anchors.join(_score_windows_per_anchor(positives, config), "id"), "searches"
        )

        negative_exprs = "id", "vector", "corpus AS scope", "label AS tag"
        negatives = top_k_in_windows(
            corpus.selectExpr(*negative_exprs),
            queries.selectExpr(*negative_exprs, "positives.window AS windows"),
            config.negatives,
            block_components,
        )
        triplets = negatives.join(
            queries.selectExpr("id AS query_id", "positives"), "query_id"
        ).selectExpr(
            "query_id AS anchor_id",
            "positives[window].id AS positive_id",
            "rank",
            "row_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )
        return work.keep(triplets, "triples")


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantise the rest. Spark orders NaN above all numbers, so the range check rejects it too."""
    valid = vectors.filter(
        f"label IS NOT NULL AND forall(vector, x -> abs({scale}D * x) < {MAX_SCORE}D)"
    )
    return valid.withColumn(
        "vector", F.expr(f"transform(vector, x -> floor({scale}D * x))")
    )


def _score_windows_per_anchor(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's ``positives``, each with the integer score range allowed for its negatives."""
    percent_of_score = "CAST(score AS decimal(20)) * {} / 100".format
    windows = positives.selectExpr(
        "*",
        f"greatest(ceil({percent_of_score(config.floor_percent)}), -{MAX_SCORE}) AS floor",
        f"least(floor({percent_of_score(config.ceiling_percent)}), {MAX_SCORE}) AS ceiling",
    )
    window = "struct(bigint(floor) AS floor, bigint(ceiling) AS ceiling)"
    positive = F.expr(f"struct(rank, row_id AS id, score, {window} AS window)")
    by_anchor = windows.filter("floor <= ceiling").groupBy(
        F.col("query_id").alias("id")
    )
    return by_anchor.agg(F.sort_array(F.collect_list(positive)).alias("positives"))
