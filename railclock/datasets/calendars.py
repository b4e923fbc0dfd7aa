"""Calendar lookups for holidays, school weeks and event notes. None of these joins fan out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.operators.joins import broadcast_if_small

# ISO weeks of the capital's school holidays in 2024.
SCHOOL_WEEKS_2024 = (1, 7, 8, 15, 16, *range(28, 36), 43, 44, 52)

WEEKS_PER_YEAR = 52


def flag_holidays(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, which is true if the service date is a public holiday."""
    holiday_dates = holidays.selectExpr(
        "holiday_date AS service_date", "true AS is_holiday"
    ).distinct()
    joined = trips.join(broadcast_if_small(holiday_dates), "service_date", "left")
    return joined.fillna(False, subset=["is_holiday"])


def classify_days(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day_kind``: holiday, bridge, weekend or workday, in that order of precedence.

    A bridge day is a Monday before or a Friday after a holiday, which many people take off.
    """
    bridge_date_sql = """CASE weekday(holiday_date)
        WHEN 1 THEN date_sub(holiday_date, 1) WHEN 3 THEN date_add(holiday_date, 1) END"""
    special_days = (
        holidays.selectExpr(
            f"stack(2, holiday_date, true, {bridge_date_sql}, false) AS (service_date, off)"
        )
        .groupBy("service_date")
        .agg(F.expr("if(bool_or(off), 'holiday', 'bridge') AS day_kind"))
    )
    day_kind = F.expr(
        "coalesce(day_kind, if(weekday(service_date) >= 5, 'weekend', 'workday'))"
    )
    joined = trips.join(broadcast_if_small(special_days), "service_date", "left")
    return joined.withColumn("day_kind", day_kind)


def build_week_calendar(
    holidays: DataFrame, year: int, school_weeks: Sequence[int]
) -> DataFrame:
    """Return ISO weeks 1 to 52 with a public holiday count and a school holiday flag.

    The count includes holidays that fall on a weekend.
    """
    holiday_counts = (
        holidays.filter(F.col("holiday_year") == year)
        .groupBy(F.weekofyear("holiday_date").alias("iso_week"))
        .count()
    )
    weeks = holidays.sparkSession.range(1, WEEKS_PER_YEAR + 1, numPartitions=1)
    return (
        weeks.selectExpr("int(id) AS iso_week")
        .join(holiday_counts, "iso_week", "left")
        .select(
            "iso_week",
            F.expr("coalesce(count, 0) AS n_holidays"),
            F.col("iso_week").isin(*school_weeks).alias("is_school_holiday"),
        )
    )


def annotate_periods(
    stats: DataFrame, notes: DataFrame, period_kind: str, period_col: str
) -> DataFrame:
    """Add ``notes``, concatenating the distinct ``period_kind`` notes per file year and period."""
    notes_by_period = (
        notes.filter(F.col("period_kind") == period_kind)
        .filter("note IS NOT NULL")
        .groupBy("note_year", "period_no")
        .agg(F.array_join(F.array_sort(F.collect_set("note")), "; "))
        .toDF("file_year", period_col, "notes")
    )
    return stats.join(notes_by_period, ["file_year", period_col], "left")
