"""Delay reports by operator, service and cause, with comparisons to the operator's published figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.enrich import attach_service_category
from railclock.functions.bins import DURATION_BINS
from railclock.operators.filters import drop_incomplete
from railclock.operators.profiles import delay_profile, ranked_profile
from railclock.schemas import CAUSES

# The operator's lateness thresholds in minutes (inclusive) for short, medium and long trips.
OFFICIAL_THRESHOLDS = (5, 10, 15)

# The only service that the operator's monthly figures cover.
PUBLISHED_SERVICE = "slo"


def delays_by_activity(trips: DataFrame) -> DataFrame:
    """Compute the delay profile per arrival activity, ranked by descending late rate."""
    return ranked_profile(trips, "arr_activity", rank_by=5)


def delays_by_operator(trips: DataFrame) -> DataFrame:
    """Compute the delay profile per operator, ranked by descending late rate."""
    return ranked_profile(trips, "operator_name", rank_by=5)


def delays_by_service_category(
    trips: DataFrame, service_register: DataFrame
) -> DataFrame:
    """Compute the yearly delay profile of open-access and contracted services by activity family."""
    categorized_trips = attach_service_category(trips, service_register)
    return delay_profile(
        categorized_trips, ["file_year", "category", "activity_family"]
    )


def official_punctuality(trips: DataFrame, regularity: DataFrame) -> DataFrame:
    """Compare the flat five-minute, official and published late rates per service and month.

    The official rule uses higher thresholds for longer trips. ``n_hidden`` counts trips that it
    classifies as on time even though they arrive at least five minutes late.
    """
    threshold = DURATION_BINS.choose("scheduled_duration", OFFICIAL_THRESHOLDS)
    measured_rates = (
        trips.withColumn("threshold", threshold)
        .filter("threshold IS NOT NULL")
        .groupBy("service", F.expr("trunc(service_date, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr("avg(int(late_5)) AS flat_rate"),
            F.expr("avg(int(arr_delay >= threshold)) AS official_rate"),
            F.expr("count_if(late_5 AND arr_delay < threshold) AS n_hidden"),
        )
    )
    published_rates = (
        drop_incomplete(regularity, ["planned", "cancelled", "late_arrivals"])
        .groupBy("month_start")
        .agg(
            F.expr(
                "try_divide(sum(late_arrivals), sum(planned - cancelled)) AS published_rate"
            )
        )
        .withColumn("service", F.lit(PUBLISHED_SERVICE))
    )
    return measured_rates.join(published_rates, ["service", "month_start"], "left")


def cause_shares(regularity: DataFrame, year: int | None = None) -> DataFrame:
    """Compute monthly totals of trains run and late, and the percentage of delays due to each cause.

    Routes are weighted by the number of trains run. A route with a null percentage still counts
    towards the denominator, so ``share_total`` can be less than 100.
    """
    monthly_rows = regularity.filter("month_start IS NOT NULL")
    if year is not None:
        monthly_rows = monthly_rows.filter(F.year("month_start") == year)
    trains_run_expr = "(planned - cancelled)"
    share_exprs = (
        f"try_divide(coalesce(sum(pct_{cause} * {trains_run_expr}), 0), sum({trains_run_expr})) AS share_{cause}"
        for cause in CAUSES
    )
    totals = monthly_rows.groupBy("month_start").agg(
        F.expr(f"coalesce(sum({trains_run_expr}), 0) AS trains_run"),
        F.expr("coalesce(sum(late_arrivals), 0) AS trains_late"),
        *map(F.expr, share_exprs),
    )
    return totals.withColumn(
        "share_total", F.expr(" + ".join(f"share_{c}" for c in CAUSES))
    )


def cause_contributions(shares: DataFrame) -> DataFrame:
    """Add each cause's contribution to the monthly late rate, in percentage points."""
    contribution_exprs = (
        f"try_divide(share_{c} * trains_late, trains_run) AS points_{c}" for c in CAUSES
    )
    return shares.selectExpr("*", *contribution_exprs)
