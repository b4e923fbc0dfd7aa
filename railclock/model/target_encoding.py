"""Target encoding of categorical features by late rate, fitted on training rows only.

The encoding is applied by joining a lookup table, so it scales to any number of stations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.model.features import (
    CATEGORICAL_FEATURES,
    LABEL_COLUMN,
    TRAIN,
    filter_split,
)
from railclock.operators.joins import broadcast_if_small
from railclock.sources.scratch import materialize

ENCODING_SCHEMA = {
    "feature": "string",
    "level": "string",
    "n_train": "bigint",
    "n_test": "bigint",
    "encoded": "double",
    "fallback": "double",
}


def compute_training_stats(df: DataFrame) -> tuple[int, float | None]:
    """Return the training row count and late rate. The rate is None if the count is zero."""
    return tuple(
        filter_split(df, TRAIN)
        .selectExpr("count(*)", f"avg(int({LABEL_COLUMN}))")
        .first()
    )


def fit_encoding(
    df: DataFrame,
    fallback: float | None,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    smoothing: float = 0,
) -> DataFrame:
    """Return one row per feature and level, with the level's training late rate as ``encoded``.

    Null and unseen values get ``fallback``, normally the overall training rate. ``smoothing`` adds
    that many pseudo-observations at the fallback rate to every level, which prevents extreme
    estimates for rare levels.
    """
    is_train = F.col("split") == TRAIN
    level_counts = (
        df.unpivot(["split", LABEL_COLUMN], list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(~is_train).alias("n_test"),
            F.count_if(is_train & F.col(LABEL_COLUMN)).alias("n_late"),
            F.lit(fallback).cast("double").alias("fallback"),
        )
    )
    encoded_rate = _smoothed_rate(
        F.col("n_late"), F.col("n_train"), fallback, smoothing
    )
    return level_counts.withColumn("encoded", encoded_rate).select(*ENCODING_SCHEMA)


def apply_encoding(
    df: DataFrame,
    encoding: DataFrame,
    features: Sequence[str],
    fallback: float,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<feature>_rate`` per feature, also joining on ``extra_keys``. Supports streaming."""
    encoding = broadcast_if_small(encoding)
    for name in features:
        rates = encoding.filter(F.col("feature") == name).select(
            *extra_keys, "level", "encoded"
        )
        df = df.join(
            rates.toDF(*extra_keys, name, f"{name}_rate"), [*extra_keys, name], "left"
        )
    return df.fillna(fallback, subset=[f"{name}_rate" for name in features])


def encode_out_of_fold(
    train_df: DataFrame,
    features: Sequence[str],
    fallback: float,
    smoothing: float,
    folds: int,
) -> DataFrame:
    """Like ``apply_encoding``, but encode each row with rates computed from the other folds.

    A rate that includes the row's own label causes target leakage, especially at small stations,
    so a model trained on it overfits to the rates and generalises poorly to later trips.
    """
    with_folds = train_df.withColumn("fold", F.pmod(F.xxhash64("dep_order"), folds))
    fold_counts = (
        with_folds.unpivot(["fold", LABEL_COLUMN], list(features), "feature", "level")
        .groupBy("feature", "level", "fold")
        .agg(F.count_if(LABEL_COLUMN).alias("n_late"), F.count("*").alias("n"))
    )
    level_window = Window.partitionBy("feature", "level")
    n_late, n = (
        F.sum(name).over(level_window) - F.col(name) for name in ("n_late", "n")
    )
    encoding = fold_counts.withColumn(
        "encoded", _smoothed_rate(n_late, n, fallback, smoothing)
    )
    return apply_encoding(
        with_folds, materialize(encoding, "folds"), features, fallback, ["fold"]
    )


def _smoothed_rate(
    n_late: Column, n: Column, fallback: float | None, smoothing: float
) -> Column:
    prior = F.lit(fallback).cast("double")
    is_known = F.col("level").isNotNull() & (n > 0)
    return F.when(is_known, (n_late + smoothing * prior) / (n + smoothing)).otherwise(
        prior
    )
