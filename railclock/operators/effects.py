"""Least-squares effects of several categorical factors on a binary outcome."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from railclock.operators.profiles import unpivot_sections
from railclock.sources.scratch import materialize

# The fit has converged when no level's mean residual exceeds this.
_SOLVER_TOLERANCE = 1e-8


@dataclass(frozen=True)
class AdditiveFit:
    """Fit result. ``effects`` holds n_rows, raw_rate and adjusted_rate per factor and level."""

    effects: DataFrame
    largest_residual: float

    @property
    def converged(self) -> bool:
        """Whether the least-squares conditions hold, as checked on the data after solving."""
        return self.largest_residual <= _SOLVER_TOLERANCE


def fit_additive_effects(
    df: DataFrame, outcome: str, fixed_factors: Mapping[str, range], open_factor: str
) -> AdditiveFit:
    """Fit ``outcome`` as the overall rate plus one effect per factor.

    ``fixed_factors`` are integer columns with a small, known range, such as the month.
    ``open_factor`` may have any cardinality. Within a factor, effects weighted by row count
    sum to zero, and ``adjusted_rate`` is the overall rate plus the level's effect.

    Spark aggregates the rows by level combination and eliminates ``open_factor`` from the normal
    equations. That leaves the driver one equation per fixed level, regardless of data size.
    """
    aggs = (F.count("*").alias("n"), F.count_if(outcome).alias("hits"))
    cell_counts = materialize(
        df.groupBy(*fixed_factors, open_factor).agg(*aggs), "cells"
    )

    # Give each fixed level a coefficient index, numbered consecutively across factors.
    factor_by_index = [name for name, levels in fixed_factors.items() for _ in levels]
    index_cols = {
        name: F.col(name) - levels.start + factor_by_index.index(name)
        for name, levels in fixed_factors.items()
    }
    equations = _build_normal_equations(
        cell_counts, list(index_cols.values()), open_factor
    )
    coefficients = F.lit(
        _solve_normal_equations(equations.collect(), factor_by_index).tolist()
    )

    fixed_effects = {name: coefficients[index] for name, index in index_cols.items()}
    level_rates = materialize(
        _compute_level_rates(cell_counts, fixed_effects, open_factor), "effects"
    )
    (largest_residual,) = level_rates.agg(F.max("residual")).first()
    return AdditiveFit(level_rates.drop("residual"), largest_residual or 0.0)


def _build_normal_equations(
    cell_counts: DataFrame, index_cols: Sequence[Column], open_factor: str
) -> DataFrame:
    """Return each index pair's row count, and its weight and hits net of ``open_factor``."""
    pair_counts = (
        cell_counts.withColumn("a", F.explode(F.array(*index_cols)))
        .withColumn("b", F.explode(F.array(*index_cols)))
        .groupBy(open_factor, "a", "b")
        .agg(F.expr("double(sum(n)) AS n"), F.expr("double(sum(hits)) AS hits"))
    )
    marginals = (
        pair_counts.filter("a = b")
        .groupBy(open_factor)
        .agg(
            F.collect_list(F.struct("a", "n")).alias("counts"),
            (F.sum("n") / len(index_cols)).alias("total"),
            (F.sum("hits") / F.sum("n")).alias("rate"),
        )
    )
    # The part explained by open_factor alone: at most one row per index pair per level.
    explained = (
        marginals.selectExpr("*", "inline(counts) AS (a, n_a)")
        .selectExpr("*", "inline(counts) AS (b, n_b)")
        .selectExpr(
            "a", "b", "0d AS n", "-n_a * n_b / total AS weight", "-n_a * rate AS hits"
        )
    )
    observed = pair_counts.selectExpr("a", "b", "n", "n AS weight", "hits")
    return observed.union(explained).groupBy("a", "b").sum("n", "weight", "hits")


def _solve_normal_equations(
    equations: Sequence[Row], factor_by_index: Sequence[str]
) -> np.ndarray:
    """Solve for one effect per coefficient index, centred within its factor."""
    counts, gram_matrix, rhs = np.zeros((3, len(factor_by_index), len(factor_by_index)))
    for a, b, *sums in equations:
        counts[a, b], gram_matrix[a, b], rhs[a, b] = sums
    counts, rhs = counts.diagonal(), rhs.diagonal()

    # Scaling by level size keeps the eigenvalues near 1, so a single threshold detects the
    # unidentifiable directions (the null space).
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    eigvals, eigvecs = np.linalg.eigh(gram_matrix * np.outer(scale, scale))
    nonzero = eigvals > 1e-10
    effects = scale * (
        eigvecs[:, nonzero] @ (eigvecs[:, nonzero].T @ (scale * rhs) / eigvals[nonzero])
    )
    for factor in set(factor_by_index):
        mask = np.array(factor_by_index) == factor
        effects[mask] -= counts[mask] @ effects[mask] / max(counts[mask].sum(), 1)
    return effects


def _compute_level_rates(
    cell_counts: DataFrame, effects: Mapping[str, Column], open_factor: str
) -> DataFrame:
    """Compute each level's rates and mean ``residual`` from the fixed factors' ``effects``."""
    fitted_df = cell_counts.withColumn("fixed_part", sum(effects.values()))
    open_rates = fitted_df.groupBy(open_factor).agg(
        F.expr("sum(hits - n * fixed_part) / sum(n) AS open_rate")
    )
    overall_rate = cell_counts.agg(F.sum("hits") / F.sum("n")).scalar()
    rates = {name: overall_rate + effect for name, effect in effects.items()}
    rates[open_factor] = F.col("open_rate")
    scored_df = fitted_df.join(open_rates, open_factor).withColumns(
        {
            "residual": F.expr("hits - n * (fixed_part + open_rate)"),
            "rates": F.map_from_arrays(F.lit(list(rates)), F.array(*rates.values())),
        }
    )
    return (
        unpivot_sections(
            scored_df, list(rates), keep=["n", "hits", "residual", "rates"]
        )
        .groupBy(F.col("section").alias("factor"), F.col("group_value").alias("level"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(hits) / sum(n) AS raw_rate"),
            F.expr("max(rates[section]) AS adjusted_rate"),
            F.expr("abs(sum(residual)) / sum(n) AS residual"),
        )
    )
