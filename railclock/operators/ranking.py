"""Top-N selection, ranking and row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName
from railclock.sources.scratch import materialize


def rank_groups(
    stats: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``sort_order``, to an aggregated report.

    Each window partition is sorted in one task, which suits small results such as regions,
    operators or months. Use ``add_row_numbers`` for anything that grows with the data.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return stats.withColumn("sort_order", row_number)


def top_n_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows overall or per group, with ``sort_order``; ``order`` must break ties.

    In both cases each task keeps only its local top ``n`` per group before the shuffle.
    """
    if within:
        return rank_groups(df, order, within).filter(F.col("sort_order") <= n)
    return rank_groups(df.orderBy(*order).limit(n), order)


def preview(
    df: DataFrame, order: str, n: int = 5, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows overall or per group, numbered in ``row_no``."""
    return top_n_rows(df, [order], n, within).withColumnRenamed("sort_order", "row_no")


def most_frequent_values(
    df: DataFrame, column: str, n: int = 10, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` most frequent non-null values with ``n_rows``, smaller value first on ties."""
    non_null_df = df.filter(F.col(column).isNotNull())
    counts = non_null_df.groupBy(*within, column).agg(F.count("*").alias("n_rows"))
    return top_n_rows(counts, [F.desc("n_rows"), column], n, within)


def filter_most_frequent(df: DataFrame, column: str, n: int = 50) -> DataFrame:
    """Keep the rows whose value in ``column`` is among the ``n`` most frequent.

    Only those ``n`` values are broadcast. ``df`` is read twice.
    """
    top_values = F.broadcast(most_frequent_values(df, column, n).select(column))
    return df.join(top_values, column, "left_semi").select(*df.columns)


def sort_into_partitions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort; add partition ID ``slice_no`` and ``row_id``, consecutive within it.

    The result is materialized because Spark samples the range boundaries and would resample them
    for a second consumer.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "slice_no": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols), "sorted")


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], within: str, name: str, start: int = 0
) -> DataFrame:
    """Number the rows within each of a few large groups, without sending a group to one task.

    Each partition from ``sort_into_partitions`` numbers its own rows, and offsets come from a
    running total of the partition sizes. ``order`` must break all ties.
    """
    sorted_df = sort_into_partitions(df, [within, *order])
    partition_sizes = sorted_df.groupBy(within, "slice_no").agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_id")
    )
    rows_before = F.sum("n").over(
        Window.partitionBy(within).orderBy("slice_no")
    ) - F.col("n")
    offsets = partition_sizes.select(
        within, "slice_no", (rows_before - F.col("first_id")).alias("shift")
    )
    row_number = F.col("row_id") + F.col("shift") + start
    return sorted_df.join(offsets, [within, "slice_no"]).select(
        *df.columns, row_number.alias(name)
    )
