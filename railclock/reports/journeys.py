"""Delays between any two stops of a trip, for passengers who board or alight at intermediate stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.trips import GROUPING_KEY
from railclock.operators.filters import filter_prefix
from railclock.operators.joins import broadcast_if_small
from railclock.operators.profiles import delay_profile
from railclock.operators.ranking import most_frequent_values


def point_names(events: DataFrame) -> DataFrame:
    """Return the most frequent ``point_name`` per ``point_code``, breaking ties by ascending name."""
    events_with_code = events.filter("point_code IS NOT NULL")
    return most_frequent_values(
        events_with_code, "point_name", 1, ["point_code"]
    ).select("point_code", "point_name")


def build_journeys(boarding_stops: DataFrame, alighting_stops: DataFrame) -> DataFrame:
    """Join each departure to every later arrival of the same trip at another station, skipping null delays."""
    boardings = boarding_stops.filter("is_call AND out_delay IS NOT NULL").selectExpr(
        *GROUPING_KEY, "point_rank AS from_rank", "point_code AS from_code", "dep_hour"
    )
    alightings = alighting_stops.filter("is_call AND in_delay IS NOT NULL").selectExpr(
        *GROUPING_KEY,
        "point_rank AS to_rank",
        "point_code AS to_code",
        "in_delay AS arr_delay",
    )
    pairs = boardings.join(alightings, list(GROUPING_KEY))
    return pairs.filter("from_rank < to_rank AND from_code != to_code")


def stop_to_stop_delays(
    stops: DataFrame, name_lookup: DataFrame, min_journeys: int = 100
) -> DataFrame:
    """Compute the delay profile per connected station pair and departure hour, labelled with ``point_names``."""
    keys = ["from_code", "to_code", "dep_hour"]
    # No need to split groups: the keys are high-cardinality, and even the largest group has only
    # one count per second of delay.
    profile = _journey_delay_profile(
        build_journeys(stops, stops), keys, min_journeys, split_groups=False
    )
    # Rebalance the much smaller aggregated result so the joins run in a separate stage and no task
    # holds both the counts and the name lookup in memory.
    report = profile.hint("rebalance", *keys)
    name_lookup = broadcast_if_small(name_lookup)
    for prefix in ("from", "to"):
        report = report.join(
            name_lookup.toDF(f"{prefix}_code", f"{prefix}_name"),
            f"{prefix}_code",
            "left",
        )
    return report.select(*keys, "from_name", "to_name", *profile.columns[len(keys) :])


def delays_between(
    stops: DataFrame,
    name_lookup: DataFrame,
    origin: str,
    destination: str,
    min_journeys: int = 100,
) -> DataFrame:
    """Compute the hourly delay profile of journeys between two stations or cities, matching by name prefix."""

    def filter_stops(prefix: str) -> DataFrame:
        matching_points = broadcast_if_small(
            filter_prefix(name_lookup, point_name=prefix)
        )
        return stops.join(matching_points, "point_code", "left_semi")

    return _journey_delay_profile(
        build_journeys(filter_stops(origin), filter_stops(destination)),
        ["dep_hour"],
        min_journeys,
    )


def _journey_delay_profile(
    journeys: DataFrame,
    keys: Sequence[str],
    min_journeys: int,
    split_groups: bool = True,
) -> DataFrame:
    profile = delay_profile(journeys, keys, split_groups=split_groups)
    profile = profile.withColumnRenamed("n_trips", "n_journeys")
    return profile.withColumn("enough_journeys", F.col("n_journeys") > min_journeys)
