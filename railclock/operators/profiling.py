"""Data profiling for any table: null counts, distinct counts and value frequencies."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import quote_identifier
from railclock.operators.filters import drop_incomplete
from railclock.operators.profiles import unpivot_sections
from railclock.operators.ranking import add_row_numbers
from railclock.sources.literals import create_literal_table

_COLUMNS_PER_SCAN = 6


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and its row, null, non-null and exact distinct counts.

    Columns of the same type are unpivoted in small batches, so each is read once, keeps its type
    and is pre-aggregated to its distinct values before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    frequencies = [
        df.unpivot(
            [], [quote_identifier(name) for name in batch], "column_name", "value"
        )
        .groupBy("column_name", "value")
        .count()
        .selectExpr(
            "column_name",
            f"'{dtype}' AS data_type",
            "value IS NULL AS is_null",
            "count",
        )
        for dtype, names in columns_by_type.items()
        for batch in batched(names, _COLUMNS_PER_SCAN)
    ]
    # Zero-count placeholder rows keep every column in the output when the table is empty.
    placeholder_rows = [(name, dtype, True, 0) for name, dtype in df.dtypes]
    placeholder_df = create_literal_table(
        df.sparkSession, placeholder_rows, dict(frequencies[0].dtypes)
    )
    return (
        reduce(DataFrame.union, [*frequencies, placeholder_df])
        .groupBy("column_name", "data_type")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(is_null, count, 0)) AS n_null"),
            F.expr("sum(if(is_null, 0, count)) AS n_filled"),
            F.expr("count_if(NOT is_null) AS n_distinct"),
        )
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each of ``columns``."""
    return profile_columns(df.select(*columns)).select("column_name", "n_distinct")


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_null: Sequence[str] = ()
) -> DataFrame:
    """Count rows per value of each column, ranked by descending frequency.

    Nulls are counted only for the columns listed in ``keep_null``.
    """
    values = unpivot_sections(df, columns, keep=[]).toDF("column_name", "column_value")
    counts = (
        values.filter(
            F.col("column_value").isNotNull() | F.col("column_name").isin(*keep_null)
        )
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("n_rows"))
    )
    order = [F.desc("n_rows"), F.asc_nulls_last("column_value")]
    ranked = add_row_numbers(
        counts, order, within="column_name", name="sort_order", start=1
    )
    return ranked.select("column_name", "sort_order", "column_value", "n_rows")


def cross_counts(
    df: DataFrame, columns: Sequence[str], count: str = "n_rows"
) -> DataFrame:
    """Cross-tabulate non-null values in long format, omitting combinations with no rows."""
    return drop_incomplete(df, columns).groupBy(*columns).agg(F.count("*").alias(count))
