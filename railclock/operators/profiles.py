"""Per-group delay statistics shared by most reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.functions.columns import quote_identifier
from railclock.operators.filters import drop_incomplete
from railclock.operators.quantiles import quantile_from_counts, with_running_counts
from railclock.operators.ranking import rank_groups
from railclock.schemas import LATE_THRESHOLDS
from railclock.sources.literals import create_literal_table

RATE_COLUMNS = tuple(f"late_rate_{minutes}" for minutes in LATE_THRESHOLDS)
PROFILE_COLUMNS = ("n_trips", "mean_delay", "median_delay", *RATE_COLUMNS)


def delay_profile(
    trips: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[int] = LATE_THRESHOLDS,
    keep_null_keys: bool = False,
    split_groups: bool = True,
) -> DataFrame:
    """Compute n_trips, the mean and exact median of arr_delay, and each ``late_rate_N`` per group.

    Trips with a null key are dropped unless ``keep_null_keys`` is set. For high-cardinality keys
    it is cheaper to disable ``split_groups``; see ``with_running_counts``.
    """
    rows = trips if keep_null_keys else drop_incomplete(trips, keys)
    return delay_profile_from_counts(
        delay_counts(rows, keys), keys, thresholds, split_groups=split_groups
    )


def ranked_profile(trips: DataFrame, key: str, rank_by: int) -> DataFrame:
    """Return a ``delay_profile`` ranked by descending late rate at ``rank_by`` minutes.

    ``key`` should be a bounded dimension, like region or operator, that does not grow with the trips.
    """
    return rank_groups(
        delay_profile(trips, [key]), [F.desc(f"late_rate_{rank_by}"), key]
    )


def add_median_delay(top_list: DataFrame, trips: DataFrame, key: str) -> DataFrame:
    """Add the exact ``median_delay`` to a small top-N result, using only its groups' trips.

    ``top_list`` is collected eagerly so that its keys can filter the second scan of ``trips``.
    """
    top_rows = top_list.collect()
    matching_trips = trips.filter(
        F.col(key).isin(sorted({row[key] for row in top_rows}))
    )
    medians = delay_profile(matching_trips, [key], thresholds=[]).select(
        key, "median_delay"
    )
    return create_literal_table(
        trips.sparkSession, top_rows, dict(top_list.dtypes)
    ).join(medians, key)


def delay_counts(
    df: DataFrame,
    keys: Sequence[str],
    delay: str = "arr_delay",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the row count ``n`` and any ``extra`` aggregates per group and ``delay`` value.

    Times have one-second resolution, so a group reduces to one row per second of delay however
    many trips it has. Shuffling on both group and delay spreads hot keys across partitions.
    """
    grouped = df.groupBy(*keys, F.expr(f"{quote_identifier(delay)} AS delay"))
    return grouped.agg(F.expr("count(*) AS n"), *extra)


def delay_profile_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[int] = LATE_THRESHOLDS,
    extra: Sequence[Column] = (),
    split_groups: bool = True,
) -> DataFrame:
    """Compute the ``delay_profile`` metrics and ``extra`` aggregates from ``delay_counts``."""
    rate_exprs = (
        f"sum(if(delay >= {m}, n, 0)) / sum(n) AS late_rate_{m}" for m in thresholds
    )
    return (
        with_running_counts(counts, keys, "delay", split_groups)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_trips"),
            F.expr("sum(delay * n) / sum(n) AS mean_delay"),
            quantile_from_counts("delay", 0.5).alias("median_delay"),
            *map(F.expr, rate_exprs),
            *extra,
        )
    )


def late_rates(
    trips: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[int] = LATE_THRESHOLDS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute n_trips and each ``late_rate_N`` per non-null key, in one shuffle (no median)."""
    rate_exprs = (
        F.expr(f"avg(int(arr_delay >= {m})) AS late_rate_{m}") for m in thresholds
    )
    grouped = drop_incomplete(trips, keys).groupBy(*keys)
    return grouped.agg(F.expr("count(*) AS n_trips"), *extra, *rate_exprs)


def late_count_aggregates(thresholds: Sequence[int] = LATE_THRESHOLDS) -> list[Column]:
    """Return ``n_late_N`` aggregates, which unlike rates can be summed across groups."""
    return [F.expr(f"count_if(arr_delay >= {m}) AS n_late_{m}") for m in thresholds]


def unpivot_sections(
    df: DataFrame, sections: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the ``sections`` columns into rows of ``section`` and string ``group_value``.

    This lets several breakdowns of a table share one scan and one aggregation.
    """
    stack_args = ", ".join(
        f"'{name}', string({quote_identifier(name)})" for name in sections
    )
    return df.selectExpr(
        *keep, f"stack({len(sections)}, {stack_args}) AS (section, group_value)"
    )


def unpivot_rates(
    stats: DataFrame, thresholds: Sequence[int] = LATE_THRESHOLDS
) -> DataFrame:
    """Unpivot the ``late_rate_N`` columns into rows of ``threshold`` and ``late_rate``."""
    rate_cols = [f"late_rate_{minutes}" for minutes in thresholds]
    stack_args = ", ".join(
        f"{minutes}, {rate_col}" for minutes, rate_col in zip(thresholds, rate_cols)
    )
    id_cols = (
        quote_identifier(name) for name in stats.columns if name not in rate_cols
    )
    return stats.selectExpr(
        *id_cols, f"stack({len(rate_cols)}, {stack_args}) AS (threshold, late_rate)"
    )


def report_total(within: Sequence[str] = (), where: str = "true") -> Column:
    """Sum n_trips over the report rows matching ``where``, in a window partitioned by ``within``."""
    return F.expr(f"sum(if({where}, n_trips, 0))").over(Window.partitionBy(*within))


def fill_empty_bins(
    stats: DataFrame, bins: DataFrame, keys: Sequence[str], count: str = "n_trips"
) -> DataFrame:
    """Left join ``bins`` to ``stats``; empty bins get a count of 0 and null measures."""
    return bins.join(stats, list(keys), "left").fillna(0, subset=[count])
