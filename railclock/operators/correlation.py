"""Pearson correlations between many columns, using pairwise-complete observations."""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName, quote_identifier
from railclock.operators.ranking import rank_groups
from railclock.sources.literals import create_literal_table

_MOMENTS_SCHEMA = (
    "column_a string, column_b string, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double, "
    "min_a double, min_b double, max_a double, max_b double"
)
_CLAMPED_CORRELATION_SQL = "if(abs(r) > 1, signum(r), r)"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation row per pair ``column_a <= column_b`` of numeric or boolean columns.

    ``n_pairs`` counts the rows where both are non-null. ``r`` is null if either column is constant
    over those rows.

    Each partition is reduced to one set of centred moments per pair with a few matrix products,
    and only those are shuffled. One SQL aggregate per pair would be far too wide to compile.
    """
    names = sorted(columns)
    numeric_df = df.selectExpr(
        *(
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in names
        )
    )
    moments = numeric_df.mapInArrow(_make_moments_reducer(names), _MOMENTS_SCHEMA)

    pair_window = Window.partitionBy("column_a", "column_b")
    total_count = F.sum("n").over(pair_window)
    mean_deltas = {
        f"gap_{side}": F.col(f"mean_{side}")
        - F.expr(f"sum(n * mean_{side})").over(pair_window) / total_count
        for side in "ab"
    }
    has_variance = "max(max_a) > min(min_a) AND max(max_b) > min(min_b)"
    corr_sql = """try_divide(
        sum(products + n * gap_a * gap_b),
        sqrt(sum(squares_a + n * gap_a * gap_a) * sum(squares_b + n * gap_b * gap_b)))"""
    correlations = (
        moments.withColumns(mean_deltas)
        .groupBy("column_a", "column_b")
        .agg(
            F.expr("sum(n) AS n_pairs"),
            F.expr(f"if({has_variance}, {corr_sql}, NULL) AS r"),
        )
    )
    pairs = list(combinations_with_replacement(names, 2))
    pairs_df = create_literal_table(
        df.sparkSession, pairs, {"column_a": "string", "column_b": "string"}
    )
    return pairs_df.join(correlations, ["column_a", "column_b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        f"if(column_a = column_b, signum(r), {_CLAMPED_CORRELATION_SQL}) AS r",
    )


def correlation_sort_order(tiebreaker: ColumnOrName) -> list[ColumnOrName]:
    """Return descending sort keys on ``r``, rounded so floating-point error cannot break ties."""
    return [F.round("r", 9).desc_nulls_last(), tiebreaker]


def get_paired_column(target: str) -> Column:
    """Return the name of the column paired with ``target`` in a matrix row, or null if absent."""
    a, b = F.col("column_a"), F.col("column_b")
    return F.when(a == target, b).when(b == target, a)


def rank_features_by_correlation(
    df: DataFrame,
    target: str,
    exclude: Sequence[str] = (),
    post_hoc: Sequence[str] = (),
) -> DataFrame:
    """Rank the other numeric columns by correlation with ``target``, one row per ``feature``.

    ``known_late`` flags the ``post_hoc`` columns, which are unavailable at prediction time.
    """
    features = [name for name in df.columns if name != target and name not in exclude]
    stack_args = ", ".join(
        f"{i}, double({quote_identifier(name)})" for i, name in enumerate(features)
    )
    corr_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    stack_sql = f"stack({len(features)}, {stack_args}) AS (at, x)"
    # An all-null row affects no statistic and keeps every feature listed when the input is empty.
    padded_df = df.unionByName(
        df.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    correlations = (
        padded_df.selectExpr(f"double({quote_identifier(target)}) AS y", stack_sql)
        .selectExpr("at", "if(y IS NULL, NULL, x) AS x", "if(x IS NULL, NULL, y) AS y")
        .groupBy("at")
        .agg(F.expr(f"if(max(x) > min(x) AND max(y) > min(y), {corr_sql}, NULL) AS r"))
        .select(
            F.lit(features)[F.col("at")].alias("feature"),
            F.expr(f"{_CLAMPED_CORRELATION_SQL} AS r"),
        )
    )
    ranked_df = rank_groups(correlations, correlation_sort_order("feature"))
    return ranked_df.withColumn("known_late", F.col("feature").isin(*post_hoc))


def _make_moments_reducer(
    names: Sequence[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the per-partition reducer as a closure, so executors need not import this package.

    In each matrix, entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also
    non-null.
    """
    n_cols = len(names)

    def compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
        not_null = ~np.isnan(values)
        mins = np.tile(np.fmin.reduce(values, axis=1, initial=np.inf)[:, None], n_cols)
        maxs = np.tile(np.fmax.reduce(values, axis=1, initial=-np.inf)[:, None], n_cols)
        for b in np.flatnonzero(~not_null.all(axis=1)):
            paired_values = values.compress(not_null[b], axis=1)
            mins[:, b] = np.fmin.reduce(paired_values, axis=1, initial=np.inf)
            maxs[:, b] = np.fmax.reduce(paired_values, axis=1, initial=-np.inf)

        # Centre first to avoid catastrophic cancellation on large values such as epoch seconds.
        counts = np.maximum(not_null.sum(axis=1, keepdims=True), 1)
        column_means = np.nansum(values, axis=1, keepdims=True) / counts
        centred = np.where(not_null, values - column_means, 0.0)
        weights = not_null.astype(float)
        n, sums = weights @ weights.T, centred @ weights.T
        mean_offset = sums / np.maximum(n, 1)
        squares = centred**2 @ weights.T - sums * mean_offset
        products = centred @ centred.T - sums * mean_offset.T
        return n, column_means + mean_offset, squares, products, mins, maxs

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, squares, products = np.zeros((4, n_cols, n_cols))
        mins = np.full((n_cols, n_cols), np.inf)
        maxs = np.full((n_cols, n_cols), -np.inf)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            new_n, new_mean, new_squares, new_products, new_mins, new_maxs = (
                compute_batch_moments(values)
            )
            delta = new_mean - mean
            batch_weight = new_n / np.maximum(n + new_n, 1)
            squares += new_squares + n * batch_weight * delta * delta
            products += new_products + n * batch_weight * delta * delta.T
            mean += batch_weight * delta
            n += new_n
            mins = np.minimum(mins, new_mins)
            maxs = np.maximum(maxs, new_maxs)

        a, b = np.nonzero(np.triu(n))
        labels = pa.array(names)
        result = {
            "column_a": labels.take(a),
            "column_b": labels.take(b),
            "n": n[a, b].astype("int64"),
        }
        result |= {"mean_a": mean[a, b], "mean_b": mean[b, a]}
        result |= {
            "squares_a": squares[a, b],
            "squares_b": squares[b, a],
            "products": products[a, b],
        }
        result |= {
            "min_a": mins[a, b],
            "min_b": mins[b, a],
            "max_a": maxs[a, b],
            "max_b": maxs[b, a],
        }
        yield pa.RecordBatch.from_pydict(result)

    return reduce_partition
