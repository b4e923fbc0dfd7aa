"""Tests for the delay model: holdout accuracy, data leakage and model explanations."""

import math
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from railclock.model.features import FEATURES, TEST, filter_split
from railclock.model.quality import evaluate_predictions
from railclock.model.rules import describe_rule, explain_model
from railclock.model.target_encoding import (
    apply_encoding,
    encode_out_of_fold,
    fit_encoding,
    compute_training_stats,
)
from railclock.model.tree import LateModel, train_model
from railclock.plans import prediction
from railclock.streaming.scores import (
    ANNOUNCED_TRIPS,
    read_current_scores,
    start_scoring,
)
from tests.comparison import compute_expected_table
from tests.rehearsal import StreamHarness
from tests.rows import collect_records, table, values

FEATURES_SCHEMA = {
    "dep_order": "bigint",
    "split": "string",
    **FEATURES,
    "late_15": "boolean",
}


def area_under_roc(labels, scores):
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic trips that are late mainly in strong gusts or at one destination."""
    rng = random.Random(4)
    records = []
    for trip_number in range(4000):
        row = {
            "dep_order": trip_number,
            "split": "train" if trip_number < 3000 else "test",
            "weekday": rng.randrange(7),
            "dest_code": rng.choice(
                ["bad", "a", "b", "c", None, f"rare {trip_number}"]
            ),
            "gust_kmh": rng.choice([None, 10.0, 30.0, 90.0]),
        }
        is_high_risk = row["dest_code"] == "bad" or row["gust_kmh"] == 90
        records.append(
            {**row, "late_15": rng.random() < (0.8 if is_high_risk else 0.05)}
        )
    return table(spark, FEATURES_SCHEMA, records)


@pytest.fixture(scope="module")
def model_dir(rows, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    train_model(rows, output_dir)
    return output_dir


def test_saved_model_learns_synthetic_risk_factors(spark, rows, model_dir):
    model = LateModel.load(spark, model_dir)
    scored_df = model.score(filter_split(rows, TEST))
    metrics = evaluate_predictions(
        scored_df, "late_probability", model.inputs.training_rate
    )
    scored_pdf = scored_df.toPandas()
    labels = scored_pdf.late_15.to_numpy()
    scores = scored_pdf.late_probability.to_numpy()
    assert metrics.n_trips == 1000
    assert metrics.area_under_roc == pytest.approx(area_under_roc(labels, scores))
    assert metrics.squared_error == pytest.approx(((scores - labels) ** 2).mean())
    assert metrics.area_under_roc > 0.85
    assert metrics.squared_error < 0.6 * metrics.baseline_error


def test_model_is_independent_of_test_labels_and_row_order(
    spark, rows, model_dir, tmp_path
):
    flipped_df = rows.withColumn(
        "late_15", F.expr("late_15 != (split = 'test')")
    ).repartition(3)
    models = LateModel.load(spark, model_dir), train_model(flipped_df, str(tmp_path))
    original_scores, retrained_scores = (
        values(model.score(rows), "dep_order", "late_probability") for model in models
    )
    assert original_scores == retrained_scores


def test_null_and_unseen_categories_use_fallback_rate(spark):
    train_rows = [
        ("train", "a", True),
        ("train", "b", False),
        *[("train", None, False)] * 2,
    ]
    schema = "split string, dest_code string, late_15 boolean"
    df = table(spark, schema, [*train_rows, ("test", "a", False), ("test", "c", True)])
    assert compute_training_stats(df) == (4, 0.25)
    encoding = fit_encoding(df, 0.25, ["dest_code"])
    inference_df = table(
        spark, "dest_code string", [(code,) for code in ("a", "b", "c", "d", None)]
    )
    encoded_df = apply_encoding(inference_df, encoding, ["dest_code"], 0.25)
    assert [rate for _, rate in values(encoded_df)] == [1, 0, 0.25, 0.25, 0.25]


def test_out_of_fold_encoding_does_not_leak_own_label(spark):
    def get_encoded_rates(first_is_late):
        trips = [(0, "a", first_is_late), *((n, "a", n % 2 == 0) for n in range(1, 40))]
        schema = "dep_order bigint, dest_code string, late_15 boolean"
        df = table(spark, schema, [*trips, (40, "alone", True)])
        encoded_df = encode_out_of_fold(
            df, ["dest_code"], fallback=0.25, smoothing=0, folds=5
        )
        return dict(values(encoded_df, "dep_order", "dest_code_rate"))

    rates_if_late = get_encoded_rates(True)
    rates_if_on_time = get_encoded_rates(False)
    assert rates_if_late[0] == rates_if_on_time[0]
    assert rates_if_late != rates_if_on_time
    assert rates_if_late[40] == 0.25


@pytest.fixture(scope="module")
def explained(spark, rows, model_dir):
    stations_df = table(
        spark, "station_code string, station_name string", [("bad", "Malgare")] * 2
    )
    explanation_df = explain_model(LateModel.load(spark, model_dir), rows, stations_df)
    return collect_records(explanation_df.orderBy("sort_order"))


def test_explanation_maps_station_names_to_rules(explained):
    rules = (row for row in explained if row["kind"] == "rule")
    probability_by_rule = {row["sort_order"]: row["late_probability"] for row in rules}
    probabilities_by_level = {
        row["description"]: [
            probability_by_rule[int(rule_id)] for rule_id in row["rules"].split(", ")
        ]
        for row in explained
        if row["kind"] == "level"
    }
    assert min(probabilities_by_level["destination: Malgare (bad)"]) > 0.6
    assert min(probabilities_by_level["destination: a"]) < 0.1
    assert "destination: any other" in probabilities_by_level


def test_rules_cover_all_trips_and_identify_synthetic_risk_factors(explained):
    rules = [row for row in explained if row["kind"] == "rule"]
    features = [row for row in explained if row["kind"] == "feature"]
    assert [sum(rule[name] for rule in rules) for name in ("n_train", "n_test")] == [
        3000,
        1000,
    ]
    assert sum(row["weight"] for row in features) == pytest.approx(1)
    top_features = {row["description"] for row in features[:2]}
    assert top_features == {"gusts", "past late rate to the destination"}
    high_gust_rules = [
        rule for rule in rules if "gusts: over 60.0 km/h" in rule["description"]
    ]
    assert high_gust_rules and all(
        rule["test_rate"] > 0.5 for rule in high_gust_rules if rule["n_test"] > 20
    )


def test_describe_rule_formats_bounds_as_readable_text():
    bounds = {
        "weekday": (4.5, math.inf),
        "rain_mm": (-math.inf, 3),
        "distance_m": (1e5, 2e5),
    }
    assert describe_rule(bounds) == (
        "day: Saturday to Sunday; rain: up to 3.0 mm or unknown; "
        "distance: over 100.0 km and up to 200.0 km"
    )
    assert describe_rule({"max_c": (-math.inf, -502)}) == "highest temperature: unknown"
    assert describe_rule({}) == "any trip"


@pytest.mark.parametrize(
    ("plan", "estimates"),
    [
        (prediction.late_model_tree, ["late_probability"]),
        (prediction.late_model_weather_gain, ["p_plain", "p_weather"]),
        (
            prediction.stream_late_model_scores,
            ["late_probability", "batch_probability"],
        ),
    ],
)
def test_models_meet_quality_thresholds_on_holdout_year(
    spark, sample_dir, plan, estimates
):
    features_pdf = compute_expected_table("late_model_features", sample_dir).to_pandas()
    test_pdf = features_pdf[features_pdf.split == "test"].sort_values("dep_order")
    scored_pdf = plan(spark, sample_dir).toPandas().sort_values("dep_order")
    assert scored_pdf.dep_order.tolist() == test_pdf.dep_order.tolist()
    assert scored_pdf.late_15.tolist() == test_pdf.late_15.tolist()

    labels = scored_pdf.late_15.to_numpy()
    baseline_error = (
        (features_pdf[features_pdf.split == "train"].late_15.mean() - labels) ** 2
    ).mean()
    for score_col in estimates:
        scores = scored_pdf[score_col].to_numpy()
        assert np.all((scores >= 0) & (scores <= 1))
        assert area_under_roc(labels, scores) > 0.55
        assert ((scores - labels) ** 2).mean() <= 1.05 * baseline_error
    if "batch_probability" in estimates:
        assert scored_pdf.late_probability.equals(scored_pdf.batch_probability)


def test_replayed_micro_batch_does_not_duplicate_scores(spark, model_dir, tmp_path):
    start_query = partial(start_scoring, model=LateModel.load(spark, model_dir))
    stream = StreamHarness(spark, tmp_path, start_query, ANNOUNCED_TRIPS)
    stream.deliver({"dep_order": 1})
    stream.lose_last_commit()
    stream.deliver({"dep_order": 2})
    assert values(read_current_scores(spark, str(tmp_path)), "dep_order") == [1, 2]
