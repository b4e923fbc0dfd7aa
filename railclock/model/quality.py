"""Evaluation metrics for decision tree predictions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.model.features import LABEL_COLUMN


@dataclass(frozen=True)
class ModelMetrics:
    """``baseline_error`` is the mean squared error of always predicting the training rate."""

    n_trips: int = 0
    area_under_roc: float | None = None
    squared_error: float | None = None
    baseline_error: float | None = None


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, training_rate: float
) -> ModelMetrics:
    """Compute exact metrics. A tree has one probability per leaf, so few rows are collected."""
    label_counts = (
        F.expr(f"count_if({LABEL_COLUMN})"),
        F.expr(f"count_if(NOT {LABEL_COLUMN})"),
    )
    leaf_counts = sorted(
        predictions.groupBy(probability_col).agg(*label_counts).collect()
    )
    if not leaf_counts:
        return ModelMetrics()
    probabilities, n_late, n_on_time = np.array(leaf_counts, dtype=float).T
    n_trips = n_late.sum() + n_on_time.sum()
    n_pairs = n_late.sum() * n_on_time.sum()

    def mean_squared_error(predicted: np.ndarray | float) -> float:
        return float(
            (n_late * (1 - predicted) ** 2 + n_on_time * predicted**2).sum() / n_trips
        )

    concordant_pairs = n_late @ (n_on_time.cumsum() - n_on_time / 2)
    auc = float(concordant_pairs / n_pairs) if n_pairs else None
    return ModelMetrics(
        int(n_trips),
        auc,
        mean_squared_error(probabilities),
        mean_squared_error(training_rate),
    )
