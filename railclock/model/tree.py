"""Training, persistence and scoring of the delay decision tree."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railclock.errors import NoTrainingRows
from railclock.model.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL_COLUMN,
    TRAIN,
    filter_split,
)
from railclock.model.target_encoding import (
    ENCODING_SCHEMA,
    apply_encoding,
    encode_out_of_fold,
    fit_encoding,
    compute_training_stats,
)
from railclock.parallel import run_concurrently
from railclock.sources.files import HadoopFileSystem, join_path
from railclock.sources.parquet import read_table, write_table
from railclock.sources.scratch import cached

# Imputed for missing numeric features. It is below every real value, so one split can isolate it.
MISSING_SENTINEL = -1000.0

_TREE = "tree"
_ENCODING = "encoding.parquet"
_INPUTS = "inputs.json"

_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Each leaf must meet both ``min_leaf_rows`` and ``min_leaf_share``."""

    max_depth: int = 6
    max_bins: int = 64
    min_leaf_rows: int = 100
    min_leaf_share: float = 0.005
    smoothing: float = 50
    folds: int = 5
    seed: int = 7


@dataclass(frozen=True)
class FeatureSpec:
    """The feature list and target encoding used to build the tree's input vector."""

    features: Sequence[str]
    training_rate: float
    encoding: DataFrame

    def assemble(self, df: DataFrame) -> DataFrame:
        """Encode categorical features and add the ``features`` vector column."""
        categorical_features = [
            name for name in self.features if name in CATEGORICAL_FEATURES
        ]
        encoded_df = apply_encoding(
            df, self.encoding, categorical_features, self.training_rate
        )
        return _assemble_features(encoded_df, self.features)


@dataclass(frozen=True)
class LateModel:
    """A saved decision tree and the target encoding of its categorical features."""

    folder: str
    inputs: FeatureSpec
    tree: DecisionTreeRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LateModel":
        """Load the model that ``train_model`` saved in ``model_dir``."""
        metadata = json.loads(
            HadoopFileSystem(spark, model_dir).first_line(join_path(model_dir, _INPUTS))
        )
        encoding = read_table(spark, join_path(model_dir, _ENCODING), ENCODING_SCHEMA)
        tree = DecisionTreeRegressionModel.load(join_path(model_dir, _TREE))
        return cls(model_dir, FeatureSpec(**metadata, encoding=encoding), tree)

    def score(self, df: DataFrame, output_col: str = "late_probability") -> DataFrame:
        """Add each row's probability of arriving fifteen minutes late. Supports streaming."""
        scored_df = self.tree.transform(self.inputs.assemble(df))
        return scored_df.select(*df.columns, F.col("prediction").alias(output_col))

    def nodes(self) -> dict[int, Row]:
        """Collect the saved nodes by id, with the root at 0. Tree depth bounds the result size."""
        spark = self.inputs.encoding.sparkSession
        nodes_df = spark.read.parquet(join_path(self.folder, _TREE, "data"))
        return {node.id: node for node in nodes_df.collect()}

    def assign_leaves(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf`` index, numbered from left to right."""
        scored_df = self.tree.transform(self.inputs.assemble(df))
        return scored_df.select(*df.columns, F.col("leaf").cast("int"))


def train_model(
    df: DataFrame,
    model_dir: str,
    features: Sequence[str] = tuple(FEATURES),
    params: TreeParams = TreeParams(),
) -> LateModel:
    """Fit the encoding and tree on the training split, save both, and return the reloaded model.

    The tree is a regression on the 0/1 label, so a leaf predicts its late rate. A classification
    tree would merge all leaves whose majority class is on time, which is nearly all of them.
    ``df`` is read several times and should be a materialized feature table.
    """
    spark = df.sparkSession
    train_df = filter_split(df, TRAIN)
    n_rows, training_rate = compute_training_stats(train_df)
    if not n_rows:
        raise NoTrainingRows("The feature table has no training rows")
    encoding = fit_encoding(train_df, training_rate, smoothing=params.smoothing)
    encoded_df, _ = run_concurrently(
        spark,
        lambda: encode_out_of_fold(
            train_df,
            CATEGORICAL_FEATURES,
            training_rate,
            params.smoothing,
            params.folds,
        ),
        lambda: write_table(encoding, join_path(model_dir, _ENCODING)),
    )

    # Spark picks split candidates from a sample. Deterministic partitioning and row order make
    # that sample, and therefore the tree, depend only on the training rows.
    num_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    partitioned_df = _assemble_features(encoded_df, features).repartition(
        num_partitions, "dep_order"
    )
    sorted_df = partitioned_df.sortWithinPartitions("dep_order")
    regressor = DecisionTreeRegressor(
        leafCol="leaf",
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_leaf_rows,
        minWeightFractionPerNode=params.min_leaf_share,
        seed=params.seed,
    )
    with cached(
        sorted_df.selectExpr("features", f"double({LABEL_COLUMN}) AS label")
    ) as labelled_df:
        regressor.fit(labelled_df).write().overwrite().save(join_path(model_dir, _TREE))
    metadata = {"features": list(features), "training_rate": training_rate}
    HadoopFileSystem(spark, model_dir).write_line(
        join_path(model_dir, _INPUTS), json.dumps(metadata)
    )
    return LateModel.load(spark, model_dir)


def _assemble_features(encoded_df: DataFrame, features: Sequence[str]) -> DataFrame:
    source_cols = (
        f"{name}_rate" if name in CATEGORICAL_FEATURES else name for name in features
    )
    input_cols = {
        f"{c}_input": F.coalesce(F.col(c).cast("double"), F.lit(MISSING_SENTINEL))
        for c in source_cols
    }
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
    return assembler.transform(encoded_df.withColumns(input_cols))
