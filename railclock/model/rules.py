"""Human-readable explanation of the delay decision tree."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from railclock.functions.columns import recode
from railclock.model.features import LABEL_COLUMN, TEST, TRAIN, WEATHER_FEATURES
from railclock.model.tree import MISSING_SENTINEL, LateModel
from railclock.operators.ranking import add_row_numbers, rank_groups
from railclock.sources.literals import create_literal_table

EXPLANATION_SCHEMA = {
    "kind": "string",
    "sort_order": "int",
    "description": "string",
    "weight": "double",
    "late_probability": "double",
    "n_train": "bigint",
    "n_test": "bigint",
    "test_rate": "double",
    "rules": "string",
}

# Maps each feature to the interval (low, high] that a leaf covers.
Bounds = Mapping[str, tuple[float, float]]

_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTHS = "January February March April May June July August September October November December".split()

# Discrete features: (display name, label for each value).
_DISCRETE_FEATURE_LABELS = {
    "weekday": ("day", dict(enumerate(_WEEKDAYS))),
    "month": ("month", dict(enumerate(_MONTHS, start=1))),
    "scheduled_hour": ("departure hour", {hour: f"{hour}h" for hour in range(24)}),
    "is_holiday": ("public holiday", {0: "no", 1: "yes"}),
}

# Continuous features: (display name, scale factor, display unit).
_CONTINUOUS_FEATURE_UNITS = {
    "distance_m": ("distance", 0.001, " km"),
    "scheduled_duration": ("journey time", 1, " min"),
    "dep_activity": ("past late rate of this kind of train", 100, "%"),
    "origin_code": ("past late rate from the origin", 100, "%"),
    "dest_code": ("past late rate to the destination", 100, "%"),
    "dest_region": ("past late rate to the region", 100, "%"),
    "gust_kmh": ("gusts", 1, " km/h"),
    "rain_mm": ("rain", 1, " mm"),
    "max_c": ("highest temperature", 1, " °C"),
}

# Display labels for the levels of target-encoded features.
_ENCODED_FEATURE_LABELS = {
    "dep_activity": "kind of train",
    "origin_code": "origin",
    "dest_code": "destination",
    "dest_region": "region",
}


def explain_model(model: LateModel, df: DataFrame, stations: DataFrame) -> DataFrame:
    """Describe the tree as ``rule``, ``feature`` and ``level`` rows, ranked within each kind.

    For a rule, ``weight`` is its share of the training trips and ``test_rate`` is its observed late
    rate on the test trips. For a feature, ``weight`` is its feature importance.

    Rules refer to target-encoded late rates. Level rows are the lookup for those: each lists a
    station, region or train type with its rate and the numbers of the ``rules`` that can apply.
    """
    spark = df.sparkSession
    leaves = extract_leaves(model)
    leaf_ids_by_risk = sorted(
        range(len(leaves)), key=lambda leaf_id: -leaves[leaf_id][1]
    )
    rules_df = create_literal_table(
        spark,
        [
            (
                leaf_id,
                rule_number,
                describe_rule(leaves[leaf_id][0]),
                leaves[leaf_id][1],
            )
            for rule_number, leaf_id in enumerate(leaf_ids_by_risk, start=1)
        ],
        {
            "leaf": "int",
            "sort_order": "int",
            "description": "string",
            "late_probability": "double",
        },
    )
    leaf_stats = (
        model.assign_leaves(df)
        .groupBy("leaf")
        .agg(
            F.expr(f"count_if(split = '{TRAIN}') AS n_train"),
            F.expr(f"count_if(split = '{TEST}') AS n_test"),
            F.expr(
                f"avg(if(split = '{TEST}', int({LABEL_COLUMN}), NULL)) AS test_rate"
            ),
        )
    )
    train_share = F.try_divide("n_train", F.sum("n_train").over(Window.partitionBy()))
    rules_df = rules_df.join(leaf_stats, "leaf", "left").fillna(
        0, subset=["n_train", "n_test"]
    )
    rules_df = rules_df.withColumns({"kind": F.lit("rule"), "weight": train_share})

    importances = zip(
        model.inputs.features, model.tree.featureImportances.toArray().tolist()
    )
    importances_df = create_literal_table(
        spark,
        [("feature", _get_display_name(name), value) for name, value in importances],
        {"kind": "string", "description": "string", "weight": "double"},
    )
    importances_df = rank_groups(importances_df, [F.desc("weight"), "description"])
    levels_df = _explain_levels(
        model, [leaves[leaf_id][0] for leaf_id in leaf_ids_by_risk], stations
    )
    combined_df = rules_df.unionByName(importances_df, allowMissingColumns=True)
    return combined_df.unionByName(levels_df, allowMissingColumns=True).select(
        *EXPLANATION_SCHEMA
    )


def extract_leaves(model: LateModel) -> list[tuple[Bounds, float]]:
    """Return the bounds and prediction of every leaf, from left to right."""
    nodes = model.nodes()

    def traverse(node: Row, bounds: Bounds) -> Iterator[tuple[Bounds, float]]:
        if node.leftChild not in nodes:
            yield bounds, node.prediction
            return
        feature = model.inputs.features[node.split.featureIndex]
        (threshold,) = node.split.leftCategoriesOrThreshold
        low, high = bounds.get(feature, (-math.inf, math.inf))
        yield from traverse(
            nodes[node.leftChild], {**bounds, feature: (low, threshold)}
        )
        yield from traverse(
            nodes[node.rightChild], {**bounds, feature: (threshold, high)}
        )

    return list(traverse(nodes[0], {}))


def describe_rule(bounds: Bounds) -> str:
    """Format the conditions of one leaf as readable text."""
    conditions = (
        f"{_get_display_name(name)}: {_format_range(name, *interval)}"
        for name, interval in bounds.items()
    )
    return "; ".join(conditions) or "any trip"


def _explain_levels(
    model: LateModel, rule_bounds: Sequence[Bounds], stations: DataFrame
) -> DataFrame:
    """List the levels of each encoded feature used in a rule, plus a fallback row per feature."""
    used_features = [
        name
        for name in _ENCODED_FEATURE_LABELS
        if any(name in bounds for bounds in rule_bounds)
    ]
    intervals = [
        (name, rule_number, *bounds.get(name, (-math.inf, math.inf)))
        for name in used_features
        for rule_number, bounds in enumerate(rule_bounds, start=1)
    ]
    spark = stations.sparkSession
    columns = ["feature", "level", "encoded", "n_train"]
    known_levels = model.inputs.encoding.filter("level IS NOT NULL").select(*columns)
    fallback_rows = [
        (name, None, model.inputs.training_rate, 0) for name in used_features
    ]
    interval_schema = {
        "feature": "string",
        "number": "int",
        "low": "double",
        "high": "double",
    }
    station_names = stations.groupBy("station_code").agg(
        F.expr("min(station_name) AS name")
    )
    level_label = F.expr("coalesce(concat(name, ' (', level, ')'), level, 'any other')")
    levels_df = (
        known_levels.union(
            create_literal_table(spark, fallback_rows, dict(known_levels.dtypes))
        )
        .join(create_literal_table(spark, intervals, interval_schema), "feature")
        .filter("encoded > low AND encoded <= high")
        .groupBy(*columns)
        .agg(F.expr("array_join(sort_array(collect_list(number)), ', ') AS rules"))
        .join(
            station_names,
            F.expr("level = station_code AND endswith(feature, '_code')"),
            "left",
        )
        .select(
            F.lit("level").alias("kind"),
            F.concat_ws(
                ": ", recode("feature", _ENCODED_FEATURE_LABELS), level_label
            ).alias("description"),
            F.col("encoded").alias("late_probability"),
            "n_train",
            "rules",
        )
    )
    order_by = [F.desc("late_probability"), "description"]
    ranked_df = add_row_numbers(
        levels_df, order_by, within="kind", name="sort_order", start=1
    )
    return ranked_df.withColumn("sort_order", F.col("sort_order").cast("int"))


def _get_display_name(feature: str) -> str:
    return (_DISCRETE_FEATURE_LABELS | _CONTINUOUS_FEATURE_UNITS)[feature][0]


def _format_range(feature: str, low: float, high: float) -> str:
    if feature in _DISCRETE_FEATURE_LABELS:
        labels = [
            label
            for value, label in _DISCRETE_FEATURE_LABELS[feature][1].items()
            if low < value <= high
        ]
        return labels[0] if len(labels) == 1 else f"{labels[0]} to {labels[-1]}"

    # The split that isolates missing values lies midway between the sentinel and the real values.
    missing_cutoff = MISSING_SENTINEL / 4
    if high < missing_cutoff:
        return "unknown"
    _, scale, unit = _CONTINUOUS_FEATURE_UNITS[feature]
    limits = [f"over {low * scale:.1f}{unit}"] if low > missing_cutoff else []
    limits += [f"up to {high * scale:.1f}{unit}"] if high < math.inf else []
    includes_missing = feature in WEATHER_FEATURES and low < MISSING_SENTINEL
    return (" and ".join(limits) or "known") + (
        " or unknown" if includes_missing else ""
    )
