"""Train the delay model on a directory of tables and report its evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from railclock.datasets.tables import Tables
from railclock.model.features import TEST, build_feature_table, filter_split
from railclock.model.quality import ModelMetrics, evaluate_predictions
from railclock.model.tree import LateModel, train_model
from railclock.sources.files import join_path
from railclock.sources.parquet import write_table

log = logging.getLogger(__name__)


def store_features(tables: Tables, output_dir: str) -> DataFrame:
    """Write the feature table, partitioned by split, and return the stored table."""
    lookups = (
        tables.read("stations"),
        tables.reusable("weather_daily"),
        tables.read("holidays"),
    )
    features = build_feature_table(tables.read("trips"), *lookups)
    path = join_path(output_dir, "features.parquet")
    return write_table(features, path, ["split"], rebalance=False)


def train_and_evaluate(tables: Tables, model_dir: str) -> ModelMetrics:
    """Train a model, save it alongside its feature table and return its test-set metrics."""
    features = store_features(tables, model_dir)
    model = train_model(features, model_dir)
    predictions = model.score(filter_split(features, TEST))
    return report_quality(model, predictions, "late_probability", "all test trips")


def report_quality(
    model: LateModel, predictions: DataFrame, probability_column: str, subset_name: str
) -> ModelMetrics:
    """Log and return metrics for a probability column, with the training late rate as baseline."""
    metrics = evaluate_predictions(
        predictions, probability_column, model.inputs.training_rate
    )
    log.info("%s over %s: %s", probability_column, subset_name, metrics)
    return metrics
