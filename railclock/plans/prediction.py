"""Plans for late-arrival prediction. The model is trained up to 2023 and tested on later years."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.datasets.tables import Source, Tables
from railclock.errors import NoTrainingRows
from railclock.jobs.training import report_quality, store_features
from railclock.model.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL_COLUMN,
    TEST,
    WEATHER_FEATURES,
    filter_split,
    assign_train_test_split,
)
from railclock.model.rules import EXPLANATION_SCHEMA, explain_model
from railclock.model.target_encoding import fit_encoding, compute_training_stats
from railclock.model.tree import LateModel, train_model
from railclock.parallel import run_concurrently
from railclock.sources.literals import create_literal_table
from railclock.sources.parquet import write_table
from railclock.sources.scratch import cached, materialize, create_scratch_dir
from railclock.streaming.replay import replay_as_stream
from railclock.streaming.scores import (
    ANNOUNCED_TRIPS,
    read_current_scores,
    start_scoring,
)

log = logging.getLogger(__name__)

_LABELLED_SCHEMA = {"dep_order": "bigint", LABEL_COLUMN: "boolean"}


def late_model_features(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Write and return each trip's pre-departure features, label and train/test split."""
    return store_features(
        Tables(spark, data_dir), create_scratch_dir(spark, "features")
    )


def late_model_target_encoding(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fit and write the target encoding of stations, activities and regions on training data."""
    tables = Tables(spark, data_dir)
    trips = assign_train_test_split(tables.read("trips"), tables.read("stations"))
    with cached(
        trips.select("split", LABEL_COLUMN, *CATEGORICAL_FEATURES)
    ) as features_df:
        _, base_rate = compute_training_stats(features_df)
        encoding = write_table(
            fit_encoding(features_df, base_rate), create_scratch_dir(spark, "encoding")
        )
    return encoding.filter("level IS NOT NULL").drop("fallback")


def late_model_tree(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Train and save the decision tree, then predict each test trip's late-arrival probability."""
    schema = {**_LABELLED_SCHEMA, "late_probability": "double"}
    features_df = late_model_features(spark, data_dir)
    if not (model := _try_train_model(features_df)):
        return create_literal_table(spark, [], schema)
    scored_df = materialize(
        model.score(filter_split(features_df, TEST)).select(*schema), "scores"
    )
    report_quality(model, scored_df, "late_probability", "all test trips")
    return scored_df


def late_model_weather_gain(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Score the test trips with decision trees trained with and without weather features."""
    schema = {
        **_LABELLED_SCHEMA,
        "has_weather": "boolean",
        "p_plain": "double",
        "p_weather": "double",
    }
    features_df = late_model_features(spark, data_dir)
    baseline_features = [name for name in FEATURES if name not in WEATHER_FEATURES]
    baseline_model, weather_model = run_concurrently(
        spark,
        partial(_try_train_model, features_df, baseline_features),
        partial(_try_train_model, features_df),
    )
    if not weather_model:
        return create_literal_table(spark, [], schema)
    test_df = filter_split(features_df, TEST).withColumn(
        "has_weather", F.coalesce(*WEATHER_FEATURES).isNotNull()
    )
    scored_df = weather_model.score(
        baseline_model.score(test_df, "p_plain"), "p_weather"
    )
    scored_df = materialize(scored_df.select(*schema), "scores")
    for score_column, model in (
        ("p_plain", baseline_model),
        ("p_weather", weather_model),
    ):
        report_quality(model, scored_df, score_column, "all test trips")
        report_quality(
            model,
            scored_df.filter("has_weather"),
            score_column,
            "test trips with weather",
        )
    return scored_df


def late_model_rules(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the tree's decision rules, the stations each applies to, and feature importances."""
    features_df = late_model_features(spark, data_dir)
    if not (model := _try_train_model(features_df)):
        return create_literal_table(spark, [], EXPLANATION_SCHEMA)
    return explain_model(model, features_df, Tables(spark, data_dir).read("stations"))


def stream_late_model_scores(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Score the test trips as a stream and join the batch scores from the same saved model."""
    schema = {
        **_LABELLED_SCHEMA,
        "late_probability": "double",
        "batch_probability": "double",
    }
    features_df = late_model_features(spark, data_dir)
    if not (model := _try_train_model(features_df)):
        return create_literal_table(spark, [], schema)
    test_df = filter_split(features_df, TEST)
    start_query = partial(start_scoring, model=model)
    output_dir = replay_as_stream(
        test_df.select(*ANNOUNCED_TRIPS), start_query, deal_by="dep_order"
    )
    batch_scores = model.score(test_df, "batch_probability")
    return (
        read_current_scores(spark, output_dir)
        .join(batch_scores, "dep_order")
        .select(*schema)
    )


def _try_train_model(
    rows: DataFrame, features: Sequence[str] = tuple(FEATURES)
) -> LateModel | None:
    try:
        return train_model(
            rows, create_scratch_dir(rows.sparkSession, "model"), features
        )
    except NoTrainingRows as exc:
        log.warning("No model: %s", exc)
        return None
