"""Evaluate common travel advice against observed late rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.reports.climate import Z_SCORE_95
from railclock.reports.weather_impact import HAZARDS

# One SQL predicate per advice rule: true if a trip follows it, false if it does not, and null if
# the rule does not apply. Weather counts as mild only if every hazard is known to be absent.
ADVICE_CONDITIONS = {
    "morning_not_evening": """CASE WHEN hour(dep_scheduled) BETWEEN 6 AND 8 THEN true
        WHEN hour(dep_scheduled) BETWEEN 16 AND 19 THEN false END""",
    "weekend_not_friday": "CASE WHEN weekday >= 4 THEN weekday > 4 END",
    "under_500_km": "distance_m < 500000",
    "mild_weather": f"NOT ({' OR '.join(HAZARDS.values())})",
}


def travel_advice(
    trips: DataFrame, conditions: Mapping[str, str] = ADVICE_CONDITIONS
) -> DataFrame:
    """Compare five-minute late rates of trips that follow and ignore each rule, per service.

    ``risk_ratio`` is ``following_rate / ignoring_rate``, reported with a 95% confidence interval.
    ``verdict`` is ``helps`` if the interval is entirely below 1, ``harms`` if it is entirely above
    1, and ``unclear`` otherwise. ``trips`` must already be joined to regional weather.
    """
    flag_exprs = (f"{condition} AS {name}" for name, condition in conditions.items())
    advice_stats = (
        trips.selectExpr("service", "late_5", *flag_exprs)
        .unpivot(["service", "late_5"], None, "advice", "follows")
        .filter("follows IS NOT NULL")
        .groupBy("service", "advice")
        .agg(
            F.expr("count_if(follows) AS n_following"),
            F.expr("count_if(NOT follows) AS n_ignoring"),
            F.expr("avg(if(follows, int(late_5), NULL)) AS following_rate"),
            F.expr("avg(if(follows, NULL, int(late_5))) AS ignoring_rate"),
        )
    )
    risk_ratio = F.try_divide("following_rate", "ignoring_rate")
    log_ratio_variance = F.expr(
        """try_divide(1 - following_rate, n_following * following_rate)
        + try_divide(1 - ignoring_rate, n_ignoring * ignoring_rate)"""
    )
    error_factor = F.exp(Z_SCORE_95 * F.sqrt(log_ratio_variance))
    ci_lower = risk_ratio / error_factor
    ci_upper = risk_ratio * error_factor
    verdict = (
        F.when(ci_upper < 1, "helps").when(ci_lower > 1, "harms").otherwise("unclear")
    )
    return advice_stats.withColumns(
        {
            "risk_ratio": risk_ratio,
            "ratio_low": ci_lower,
            "ratio_high": ci_upper,
            "verdict": verdict,
        }
    )
