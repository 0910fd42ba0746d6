"""A weakly supervised quality classifier: a linear model trained on heuristic votes instead of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.llm.batches import (
    split_batches_by_bytes,
    slice_by_bytes,
    matrix_rows_to_binary,
    unpack_column,
)
from rallylake.llm.label_model import LabelModel, fit_label_model
from rallylake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from rallylake.llm.text_signals import BAD, LABELLERS, Labeller, TextSignals

_TEXT_BYTES_PER_BATCH = 1 << 20
_ROWS_PER_TRAINING_TASK = 4_000
_BYTES_PER_TRAINING_TASK = 32 << 20
_DECISIVE_WEIGHT = -30.0
_MIN_UNCERTAINTY = 1e-3
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over hashed features, with the ``labellers`` and label model used to train it.

    The corpus may contain no document flagged by a decisive labeller, so each such flag is a fixed-weight feature.
    """

    labellers: tuple[Labeller, ...]
    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, or 0 if it is null or has no words.

        Rows are scored independently.
        """
        weights = self.weights
        intercept = self.intercept
        labellers = self.labellers
        flag_weights = _DECISIVE_WEIGHT * np.array(
            [labeller.decisive for labeller in labellers]
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for batch_slice in slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH):
                signals = TextSignals(texts[batch_slice])
                rows, indexes, values = signals.features(len(weights))
                log_odds = intercept + np.bincount(
                    rows, weights[indexes] * values, len(signals.words)
                )
                log_odds += (signals.votes(labellers) == BAD) @ flag_weights
                scores[batch_slice] = np.where(signals.words > 0, sigmoid(log_odds), 0)
            return pa.array(scores)

        return F.arrow_udf(predict_proba, "double")(F.make_valid_utf8(text))


def fit_quality_model(
    docs: DataFrame,
    labellers: tuple[Labeller, ...] = LABELLERS,
    training_rows: int = 20_000,
    num_features: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Estimate labeller accuracies from their votes on all documents, then train the classifier on the posteriors.

    Votes are collected to the driver only as counts per vote pattern, at most ``3 ** len(labellers)`` rows. The
    classifier is trained on about ``training_rows`` documents, sampled by a hash of id and text: each task fits a
    random shard to convergence, and the weights are averaged (Mann et al., "Efficient Large-Scale Distributed Training
    of Conditional Maximum Entropy Models", 2009).
    """
    texts = docs.select(
        F.make_valid_utf8(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("lottery"),
    )
    votes = texts.select("text").mapInArrow(
        partial(_compute_votes, labellers=labellers), "votes binary, size int"
    )
    patterns = votes.groupBy("votes").agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    patterns = patterns.toArrow().sort_by("votes")
    doc_counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        unpack_column(patterns["votes"], np.int8).reshape(-1, len(labellers)),
        doc_counts,
    )
    if not len(patterns):
        return QualityModel(labellers, label_model, np.zeros(num_features), 0.0)

    total_docs = int(doc_counts.sum())
    rows_per_task = min(
        _ROWS_PER_TRAINING_TASK,
        _BYTES_PER_TRAINING_TASK * total_docs // sum(patterns["size"].to_pylist()),
    )
    num_shards = -(-min(total_docs, training_rows) // max(rows_per_task, 1))
    sample = texts.filter(F.pmod("lottery", F.lit(total_docs)) < training_rows)
    shard_weights = sample.groupBy(
        F.pmod(F.xxhash64("lottery"), F.lit(num_shards))
    ).applyInArrow(
        lambda shard: _fit_shard(shard, labellers, label_model, num_features),
        "feature long, weight double, examples long",
    )
    weighted_sums = shard_weights.groupBy("feature").agg(
        F.expr("sum(weight * examples) AS total"), F.expr("sum(examples) AS examples")
    )
    feature_indexes, total_weight, example_counts = (
        column.to_numpy() for column in weighted_sums.toArrow().columns
    )
    weights = np.zeros(num_features + 1)
    weights[feature_indexes] = total_weight / example_counts.max(initial=1)
    return QualityModel(labellers, label_model, weights[:-1], weights[-1])


def classify_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (score >= ``threshold``), using ``model`` or fitting one on ``docs``.

    All rows are returned, including duplicates and rows with a null id. Text that is null or has no words scores 0.
    Existing output columns are overwritten, and empty input gives empty output. Texts are never truncated.
    """
    model = model or fit_quality_model(
        docs, id_column=id_column, text_column=text_column
    )
    scored = docs.withColumn("quality_score", model.score(text_column))
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`classify_quality` marks as ``kept``, preserving the input schema."""
    model = model or fit_quality_model(
        docs, id_column=id_column, text_column=text_column
    )
    return docs.filter(model.score(text_column) >= threshold)


def _compute_votes(
    batches: Iterator[pa.RecordBatch], labellers: tuple[Labeller, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        signals = TextSignals(batch["text"])
        columns = {
            "votes": matrix_rows_to_binary(signals.votes(labellers)),
            "size": pc.binary_length(batch["text"]).cast("int32"),
        }
        yield pa.record_batch(columns).filter(signals.words > 0)


def _fit_shard(
    shard: pa.Table,
    labellers: tuple[Labeller, ...],
    label_model: LabelModel,
    num_features: int,
) -> pa.Table:
    """Fit logistic regression weights to a shard's posteriors. Feature index ``num_features`` is the intercept."""
    flat_indexes = []
    feature_values = []
    posteriors = []
    num_rows = 0
    for batch in split_batches_by_bytes(
        shard.to_batches(), "text", _TEXT_BYTES_PER_BATCH
    ):
        signals = TextSignals(batch["text"])
        has_words = signals.words > 0
        rows, indexes, values = signals.features(num_features)
        batch_flat_indexes = (
            (num_rows + np.cumsum(has_words) - 1)[rows] * num_features + indexes
        )[has_words[rows]]
        unique_indexes, inverse = np.unique(batch_flat_indexes, return_inverse=True)
        flat_indexes.append(unique_indexes)
        feature_values.append(np.bincount(inverse, values[has_words[rows]]))
        posteriors.append(label_model.posterior(signals.votes(labellers))[has_words])
        num_rows += has_words.sum()

    feature_matrix = SparseMatrix(
        *np.divmod(np.concatenate(flat_indexes), num_features),
        np.concatenate(feature_values),
        (num_rows, num_features),
    )
    weights = fit_logistic(
        feature_matrix,
        np.clip(np.concatenate(posteriors), _MIN_UNCERTAINTY, 1 - _MIN_UNCERTAINTY),
        _L2_PENALTY,
    )
    active_features = np.union1d(np.flatnonzero(weights), [num_features])
    return pa.table(
        {
            "feature": active_features,
            "weight": weights[active_features],
            "examples": np.full(len(active_features), num_rows),
        }
    )
