"""Display labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName, as_column, recode

# French weekday names (starting on Monday) and month names.
WEEKDAY_NAMES = (
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
    "Dimanche",
)
MONTH_NAMES = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the French name for a weekday number (Monday is 0)."""
    return recode(weekday, dict(enumerate(WEEKDAY_NAMES)))


def month_name(month: ColumnOrName) -> Column:
    """Return the French name for a month number (January is 1)."""
    return recode(month, dict(enumerate(MONTH_NAMES, start=1)))


def route_label(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Format a route as ``origin → destination``; null if either is null."""
    return F.concat(origin, F.lit(" → "), destination)


def format_kilometre_range(lower_m: ColumnOrName, upper_m: ColumnOrName) -> Column:
    """Format two distances in metres as a range of whole kilometres, such as ``0 - 120``."""
    bounds = (
        (as_column(metres) / 1000).cast("bigint") for metres in (lower_m, upper_m)
    )
    return F.format_string("%d - %d", *bounds)
