"""Binning of delay, duration, distance and weather values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bins:
    """Bins defined by their lower edges, in ascending order.

    Each bin is left-closed and right-open; the last has no upper bound. Values below the first
    edge map to null, as do null inputs unless ``missing`` provides a fill value.
    """

    edges: tuple[float, ...]
    names: tuple[str, ...] = ()
    missing: float | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        """The bin labels: ``names`` if provided, otherwise generated from the edges."""
        bounded_labels = (
            f"{lower} to {upper}" for lower, upper in zip(self.edges, self.edges[1:])
        )
        return self.names or (*bounded_labels, f"{self.edges[-1]} and over")

    def index(self, value: ColumnOrName) -> Column:
        """Return the zero-based index of the value's bin."""
        return self.choose(value, range(len(self.edges)))

    def lower(self, value: ColumnOrName) -> Column:
        """Return the lower edge of the value's bin."""
        return self.choose(value, self.edges)

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the value's bin."""
        return self.choose(value, self.labels)

    def choose(self, value: ColumnOrName, choices: Sequence[object]) -> Column:
        """Return the element of ``choices`` at the index of the value's bin."""
        value = as_column(value)
        if self.missing is not None:
            value = F.coalesce(value, F.lit(self.missing))
        *lower_bins, (last_edge, last_choice) = zip(self.edges, choices, strict=True)
        case_expr = F.when(value >= last_edge, last_choice)
        for edge, choice in reversed(lower_bins):
            case_expr = case_expr.when(value >= edge, choice)
        return case_expr


# Scheduled duration and arrival delay, in minutes.
DURATION_BINS = Bins((0, 90, 180), names=("<1h30", "1h30-3h", ">3h"))
DELAY_BINS = Bins((float("-inf"), -10, -5, 0, 5, 10, 15, 30, 60))

# Daily weather; each key's suffix is its unit. Sites rarely report zero snow or rain explicitly.
WEATHER_BINS = {
    "snow_cm": Bins((0, 1, 20, 100), missing=0),
    "rain_mm": Bins((0, 5, 10, 15), missing=0),
    "visibility_km": Bins((0, 10, 11, 12, 13, 14, 15), missing=0),
    "gust_kmh": Bins((0, 30, 40, 50, 60, 70, 80)),
    "max_c": Bins((0, 5, 10, 15, 20, 25, 30, 35)),
    "min_c": Bins((-15, -5, 0, 5, 10, 15)),
}


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins between two integers, each left-open and right-closed.

    The first edge is lowered by 0.1% of the range to include ``least``. A zero-width range is
    instead extended by 0.1% of the value on each side.
    """

    least: int
    greatest: int
    count: int

    @property
    def edges(self) -> list[float]:
        """The ``count + 1`` bin edges in ascending order."""
        span = self.greatest - self.least
        margin = 0 if span else 0.001 * (abs(self.least) or 1)
        low = self.least - margin
        high = self.greatest + margin
        edges = [
            low + step * (high - low) / self.count for step in range(self.count + 1)
        ]
        return [edges[0] - 0.001 * span, *edges[1:]]

    def index(self, value: ColumnOrName) -> Column:
        """Return the index of the value's bin, using integer arithmetic so that edges are exact."""
        span = self.greatest - self.least
        if span == 0:
            return F.lit((self.count - 1) // 2)
        numerator = F.greatest(
            (as_column(value) - self.least) * self.count - 1, F.lit(0)
        )
        return F.call_function("div", numerator, F.lit(span)).cast("int")
