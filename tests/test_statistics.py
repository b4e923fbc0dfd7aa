"""Tests for statistical operators, using NumPy and pandas as reference implementations."""

import numpy as np
import pandas as pd
import pytest

from railclock.operators import distributions, sketches
from railclock.operators.correlation import (
    correlation_matrix,
    rank_features_by_correlation,
)
from railclock.operators.effects import fit_additive_effects
from railclock.operators.quantiles import numeric_summary
from tests.rows import only, collect_records, table, values


def test_quantiles_are_exact_for_large_and_tiny_groups(sliced_spark):
    rng = np.random.default_rng(1)
    groups = {
        "all different": rng.lognormal(size=60_001),
        "a third equal": np.concatenate([np.zeros(20_000), rng.normal(size=40_000)]),
        "two values": np.repeat([1.0, 2.0], 15_000),
        "pair": np.array([1.0, 10.0]),
        None: np.array([4.0]),
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in samples.tolist()
    ]
    df = table(
        sliced_spark, "key string, x double", [*rows, ("empty", None)]
    ).repartition(5)
    probabilities = {"p0": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "p100": 1}
    actual = {
        row["key"]: row
        for row in collect_records(numeric_summary(df, "x", ["key"], probabilities))
    }
    for key, samples in groups.items():
        expected = np.quantile(samples, list(probabilities.values()))
        assert [actual[key][name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )
    assert (actual["empty"]["n_values"], actual["empty"]["median"]) == (0, None)
    assert actual[None]["stddev"] is None


def test_correlation_drops_nulls_pairwise(spark):
    rows = [(1, 1, 0.1), (2, 5, 0.1), (4, 3, 0.1), (None, 9, 0.7), (7, None, 0.1)]
    matrix = correlation_matrix(
        table(spark, "a int, b int, c double", rows), ["a", "b", "c"]
    )
    actual = {(a, b): (n_pairs, r) for a, b, n_pairs, r in values(matrix)}
    assert actual["a", "b"] == (3, pytest.approx(0.327327, abs=1e-6))
    assert actual["a", "c"] == (4, None)
    assert actual["c", "c"] == (5, 1)


def test_correlation_is_numerically_stable_across_batches_and_partitions(sliced_spark):
    sliced_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        np.cumsum(rng.integers(-9, 10, (3000, 4)), axis=0), columns=list("abcd")
    )
    pdf = pdf.astype(float).mask(rng.random(pdf.shape) < 0.2)
    pdf.loc[:2000, "d"] = np.nan
    rows = (pdf + 1.7e9).astype(object).where(pdf.notna(), None).to_dict("records")
    df = table(sliced_spark, dict.fromkeys(pdf, "double"), rows)
    for a, b, n_pairs, r in values(correlation_matrix(df, df.columns)):
        assert n_pairs == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-8)


def test_features_are_ranked_by_signed_correlation(spark):
    rows = [(x, x, -x, 0, x) for x in range(5)]
    df = table(spark, "target int, up int, down int, flat int, leak int", rows)
    ranked_df = rank_features_by_correlation(
        df, "target", exclude=["leak"], post_hoc=["down"]
    )
    assert values(ranked_df, "sort_order", "feature", "known_late") == [
        (1, "up", False),
        (2, "down", True),
        (3, "flat", False),
    ]


def test_feature_ranking_lists_all_features_for_empty_input(spark):
    df = table(spark, "target int, up int, down int", [(1, 1, 1)]).limit(0)
    ranked_df = rank_features_by_correlation(df, "target")
    assert values(ranked_df, "sort_order", "feature", "r") == [
        (1, "down", None),
        (2, "up", None),
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    rows = [("wide", x) for x in (0, 10, 11, 100, None)] + [("flat", 3)]
    bins = distributions.histogram(
        table(spark, "key string, x double", rows), "x", "key", bins=10
    )
    assert bins.count() == 20
    assert values(bins.where("n_values > 0"), "key", "bin_index", "n_values") == [
        ("flat", 5, 1),
        ("wide", 0, 1),
        ("wide", 1, 2),
        ("wide", 9, 1),
    ]


def test_fixed_width_histogram_uses_minimum_number_of_bins(spark):
    bins = distributions.fixed_width_histogram(
        table(spark, "x int", [(3,), (33,)]), "x", 10
    )
    assert values(bins) == [(0, 3, 13, 1), (1, 13, 23, 0), (2, 23, 33, 1)]


def test_density_integrates_to_one_and_requires_two_distinct_values(spark):
    rows = [("curve", x) for x in (1, 1, 2, 7)] + [
        ("flat", 3),
        ("flat", 3),
        ("single", 1),
    ]
    df = table(spark, "key string, x double", rows)
    curve = (
        distributions.density(df, "x", "key", bw_adjust=0.5).toPandas().sort_values("x")
    )
    assert set(curve.key) == {"curve"}
    assert curve.bandwidth.iloc[0] == pytest.approx(
        np.std([1, 1, 2, 7], ddof=1) * 4**-0.2 / 2
    )
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.003)


def least_squares_rates(pdf, factors, outcome):
    """Fit the full design matrix and return overall rate plus centred effect per factor level."""
    levels = [(name, level) for name in factors for level in pdf[name].unique()]
    design_matrix = np.column_stack(
        [pdf[name] == level for name, level in levels]
    ).astype(float)
    effects = np.linalg.lstsq(design_matrix, pdf[outcome].astype(float), rcond=1e-10)[0]
    for name in factors:
        factor_mask = np.array([factor == name for factor, _ in levels])
        effects[factor_mask] -= (
            design_matrix[:, factor_mask] @ effects[factor_mask]
        ).mean()
    overall_rate = pdf[outcome].mean()
    return {
        (name, str(level)): overall_rate + effect
        for (name, level), effect in zip(levels, effects)
    }


def test_additive_effects_converge_with_collinear_factors(spark):
    rows = [(n % 2, n % 2, str(n % 2), n % 4 == 0) for n in range(40)]
    df = table(spark, "a int, b int, c string, late boolean", rows)
    fit = fit_additive_effects(df, "late", {"a": range(3), "b": range(2)}, "c")
    assert fit.converged
    effects = [
        rate - 0.25
        for rate in values(fit.effects.where("level = '0'"), "adjusted_rate")
    ]
    assert sum(effects) == pytest.approx(0.25)


def test_distinct_sketches_ignore_duplicates_and_merge_without_double_counting(spark):
    df = spark.range(300_000).selectExpr("id % 2 AS half", "string(id % 100001) AS x")
    sketches_df = sketches.build_distinct_sketches(df, ["half"], ["x"])
    estimate = only(sketches.estimate_distinct_counts(sketches_df, [], ["x"]))
    assert estimate == {"n_rows": 300_000, "x": pytest.approx(100_001, rel=0.03)}
    duplicate_sketches_df = sketches.build_distinct_sketches(
        df.union(df).repartition(5), ["half"], ["x"]
    )
    assert (
        only(sketches.estimate_distinct_counts(duplicate_sketches_df, [], ["x"]))["x"]
        == estimate["x"]
    )


def test_frequent_values_are_detected_in_long_tailed_data(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END AS x"
    df = spark.range(400_000).selectExpr(value_expr)
    actual = only(sketches.estimate_frequent_values(df, "x", share=0.005, error=0.001))
    assert actual == {
        "x": "in",
        "approx_rows": pytest.approx(2000, abs=400),
        "total_rows": 400_000,
    }
