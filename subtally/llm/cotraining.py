"""Co-training (Blum and Mitchell, 1998): two classifiers on separate views exchange pseudo-labels.

In each round both score every unlabelled document, and the most confident predictions of each are
added to the other's training set. The classifiers are logistic regressions on a bounded training
set; scoring, which grows with the corpus, runs on the cluster.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from subtally.llm.arrays import get_byte_buffers

VIEWS = ("content", "metadata")
FEATURE_DTYPE = np.dtype("<f2")
_L2_PENALTIES = (0.1, 10.0)
_CALIBRATION_PENALTY = 4.0
_HEATS = 256
_BLOCK_ROWS = 1024


class LinearModel(NamedTuple):
    """A model whose log-odds are linear in the features."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return features @ self.weights + self.bias


class CoTrainedModel(NamedTuple):
    """A calibrated classifier for each of `VIEWS`, the model that combines them, and the number of
    pseudo-labels each received from the other."""

    views: tuple[LinearModel, ...]
    combination: LinearModel
    pseudo_labels: tuple[int, ...]

    def probability(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        return sigmoid(self.combination.margin(_compute_margins(self.views, rows)))


def co_train(
    features: DataFrame,
    labelled: pa.Table,
    rounds: int,
    per_round: int,
    confidence: float,
) -> CoTrainedModel:
    """Train a model to predict the boolean `label` of `labelled`, which also has `held_out` and the
    columns of `features`: `doc_id`, and each of `VIEWS` as packed `FEATURE_DTYPE` values.

    In each round, each view pseudo-labels up to `per_round` documents whose calibrated probability
    is at least `confidence`, in the class proportions of the labelled data. Held-out rows are used
    only to calibrate and weight the views, so an uninformative view produces no pseudo-labels and
    does not affect the prediction.
    """
    held_out = labelled.filter(labelled["held_out"])
    seed_set = labelled.filter(~_to_bool_array(labelled["held_out"])).select(
        [*features.columns, "label"]
    )
    positive_rate = (_to_bool_array(labelled["label"]).sum() + 0.5) / (
        labelled.num_rows + 1
    )
    quotas = [
        max(round(per_round * rate), 1) for rate in (1 - positive_rate, positive_rate)
    ]
    train_sets, labelled_ids = [seed_set] * len(VIEWS), labelled["doc_id"].to_numpy()

    models = _fit_view_classifiers(train_sets, held_out)
    for _ in range(rounds):
        selected = _select_most_confident(
            features,
            models,
            labelled_ids,
            quotas,
            np.log(confidence / (1 - confidence)),
        )
        if not selected.num_rows:
            break
        source_view, selected = selected["view"].to_numpy(), selected.select(
            seed_set.column_names
        ).cast(seed_set.schema)
        train_sets = [
            pa.concat_tables([table, selected.filter(source_view != i)])
            for i, table in enumerate(train_sets)
        ]
        labelled_ids = np.append(labelled_ids, selected["doc_id"].to_numpy())
        models = _fit_view_classifiers(train_sets, held_out)

    # The log-odds of independent views are summed, with the prior odds counted once.
    independence_prior = LinearModel(
        np.ones(len(VIEWS)), -np.log(positive_rate / (1 - positive_rate))
    )
    combination = fit_logistic(
        _compute_margins(models, held_out),
        _to_bool_array(held_out["label"]),
        _CALIBRATION_PENALTY,
        independence_prior,
    )
    return CoTrainedModel(
        models, combination, tuple(len(table) - len(seed_set) for table in train_sets)
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, prior: LinearModel
) -> LinearModel:
    """Fit a logistic regression by damped Newton steps, with an L2 `penalty` centred on `prior`."""
    weights = prior_weights = np.append(prior.weights, prior.bias)

    def iter_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the design matrix and labels in blocks, so only one block at a time is upcast to float64."""
        for start in range(0, len(labels), _BLOCK_ROWS):
            rows = slice(start, start + _BLOCK_ROWS)
            yield np.column_stack([features[rows], np.ones(len(labels[rows]))]), labels[
                rows
            ]

    def evaluate_objective(
        candidate: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        loss = penalty / 2 * np.square(candidate - prior_weights).sum()
        gradient = penalty * (candidate - prior_weights)
        hessian = penalty * np.eye(len(prior_weights))
        for design, block_labels in iter_blocks():
            margin = design @ candidate
            predicted = sigmoid(margin)
            loss += np.logaddexp(0, np.where(block_labels, -margin, margin)).sum()
            gradient += design.T @ (predicted - block_labels)
            design *= np.sqrt(predicted * (1 - predicted))[:, None]
            hessian += design.T @ design
        return loss, gradient, hessian

    loss, gradient, hessian = evaluate_objective(weights)
    while gradient @ (step := np.linalg.solve(hessian, gradient)) > 1e-4:
        while (trial := evaluate_objective(weights - step))[0] > loss:
            step /= 2
        weights, (loss, gradient, hessian) = weights - step, trial
    return LinearModel(weights[:-1], weights[-1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margin))


def _fit_view_classifiers(
    train_sets: list[pa.Table], held_out: pa.Table
) -> tuple[LinearModel, ...]:
    """Fit a classifier for each view and calibrate it on the held-out rows (Platt scaling)."""
    models = []
    for name, penalty, table in zip(VIEWS, _L2_PENALTIES, train_sets):
        features = _to_feature_array(table[name]).reshape(table.num_rows, -1)
        labels = _to_bool_array(table["label"])
        log_odds = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
        uncalibrated = fit_logistic(
            features,
            labels,
            penalty,
            LinearModel(np.zeros(features.shape[1]), log_odds),
        )
        margin = uncalibrated.margin(
            _to_feature_array(held_out[name]).reshape(-1, features.shape[1])
        )
        [slope], intercept = fit_logistic(
            margin[:, None],
            _to_bool_array(held_out["label"]),
            _CALIBRATION_PENALTY,
            LinearModel(np.ones(1), 0),
        )
        models.append(
            LinearModel(
                slope * uncalibrated.weights, slope * uncalibrated.bias + intercept
            )
        )
    return tuple(models)


def _select_most_confident(
    features: DataFrame,
    models: tuple[LinearModel, ...],
    labelled_ids: np.ndarray,
    quotas: list[int],
    min_margin: float,
) -> pa.Table:
    """Return the unlabelled documents with the largest margins, up to the quota for each `view` and `label`."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            is_unlabelled = ~np.isin(doc_ids, labelled_ids)
            for view, margin in enumerate(_compute_margins(models, batch).round(6).T):
                for label, class_margin in enumerate((-margin, margin)):
                    order = np.lexsort((doc_ids, -class_margin))
                    top_indices = order[
                        (is_unlabelled & (class_margin >= min_margin))[order]
                    ][: quotas[label]]
                    yield (
                        batch.take(top_indices)
                        .append_column(
                            "view", pa.array(np.full(len(top_indices), view))
                        )
                        .append_column(
                            "label", pa.array(np.full(len(top_indices), bool(label)))
                        )
                        .append_column("strength", pa.array(class_margin[top_indices]))
                    )

    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in features.dtypes)
    candidates = features.mapInArrow(
        select_candidates, f"{schema_ddl}, view long, label boolean, strength double"
    )
    # Spark also applies a constant rank limit before the shuffle. Taking the top k in two stages, per
    # salt and then globally, keeps the number of rows in one task from growing with the corpus.
    for salt in (spark_partition_id() % _HEATS, lit(0)):
        rank_window = Window.partitionBy("view", "label", "heat").orderBy(
            desc("strength"), "doc_id"
        )
        ranked = candidates.withColumn("heat", salt).withColumn(
            "rank", row_number().over(rank_window)
        )
        candidates = ranked.filter(col("rank") <= max(quotas))
    return (
        candidates.filter(
            col("rank") <= when(col("label"), quotas[1]).otherwise(quotas[0])
        )
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("view", "ascending")])
    )


def _compute_margins(
    models: tuple[LinearModel, ...], rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [
            model.margin(_to_feature_array(rows[name]).reshape(-1, len(model.weights)))
            for name, model in zip(VIEWS, models)
        ]
    )


def _to_feature_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    contiguous = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return get_byte_buffers(contiguous)[0].view(FEATURE_DTYPE)


def _to_bool_array(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(bool)
