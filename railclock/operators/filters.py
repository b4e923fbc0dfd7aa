"""Row filters and column cleanup. All are narrow transformations, pipelined with the scan."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from railclock.functions.columns import all_not_null, quote_identifier


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping``, in order, and rename them."""
    return df.selectExpr(
        *(
            f"{quote_identifier(old)} AS {quote_identifier(new)}"
            for old, new in mapping.items()
        )
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any ``subset`` column (all columns by default)."""
    return df.filter(all_not_null(df.columns if subset is None else subset))


def replace_sentinels_with_null(df: DataFrame, sentinels: Sequence[float]) -> DataFrame:
    """Replace sentinel values with null in every numeric column."""
    sentinels_sql = ", ".join(f"{float(value)}d" for value in sentinels)
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return df.withColumns(
        {
            c: F.expr(
                f"if({quote_identifier(c)} IN ({sentinels_sql}), NULL, {quote_identifier(c)})"
            )
            for c in numeric_cols
        }
    )


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace nulls in the given numeric columns with ``value``."""
    return df.fillna(value, subset=list(columns))


def filter_prefix(df: DataFrame, **prefixes: str | None) -> DataFrame:
    """Keep rows where each named column starts with its literal prefix; None means any."""
    for name, prefix in prefixes.items():
        if prefix is not None:
            df = df.filter(F.col(name).startswith(prefix))
    return df


def filter_range(
    df: DataFrame,
    column: str,
    low: object = None,
    high: object = None,
    closed: Literal["both", "left", "right", "neither"] = "both",
) -> DataFrame:
    """Keep rows between two optional bounds; ``closed`` sets which bounds are inclusive."""
    value = F.col(column)
    if low is not None:
        df = df.filter(value >= low if closed in ("both", "left") else value > low)
    if high is not None:
        df = df.filter(value <= high if closed in ("both", "right") else value < high)
    return df


def filter_values(df: DataFrame, **allowed: Sequence[object] | None) -> DataFrame:
    """Keep rows where each named column holds one of its allowed values; None means any."""
    for name, values in allowed.items():
        if values is not None:
            df = df.filter(F.col(name).isin(list(values)))
    return df


def filter_min_support(
    stats: DataFrame, threshold: int, count_col: str = "n_trips"
) -> DataFrame:
    """Keep groups with strictly more than ``threshold`` trips."""
    return stats.filter(F.col(count_col) > threshold)


def mask_low_support(
    stats: DataFrame, min_count: int, count_col: str = "n_trips"
) -> DataFrame:
    """Set late rates to null for groups below ``min_count`` trips, keeping rows and counts."""
    has_support = F.col(count_col) >= min_count
    rate_cols = [name for name in stats.columns if name.startswith("late_rate")]
    return stats.withColumns(
        {name: F.when(has_support, F.col(name)) for name in rate_cols}
    )
