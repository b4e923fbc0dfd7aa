"""Exact nearest-neighbour join on latitude and longitude, using equi-joins on grid cells.

Sites are indexed in a hierarchical grid that stores the minimum bounding box of each cell's sites.
The search runs from coarse cells to fine ones. Every edge of a box touches a site, so each box
gives an upper bound on the nearest distance, and boxes beyond the tightest bound are pruned. That
leaves a few cells per level, whether the target lies among the sites or far from all of them.

Small groups of sites, such as hourly readings, would produce nearly one cell per site and level.
Each such group is searched locally within a task instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.operators.filters import drop_incomplete
from railclock.operators.joins import broadcast_if_small
from railclock.operators.nearest_in_groups import find_nearest_in_groups
from railclock.sources.scratch import materialize

# Cell width in degrees per grid level, from the global root cell to the finest.
_CELL_WIDTHS = (math.inf, 8, 1, 1 / 8, 1 / 64)

# Use the grid index if any group has more sites than this.
_MOST_SITES_PER_TASK = 100_000


def _squared_distance_sql(delta_lat: str, delta_lon: str) -> str:
    return f"({delta_lat}) * ({delta_lat}) + ({delta_lon}) * ({delta_lon})"


_SITE_DISTANCE_SQL = _squared_distance_sql("lat - site_lat", "lon - site_lon")
_BOX_MIN_DISTANCE_SQL = _squared_distance_sql(
    "greatest(box.south - lat, lat - box.north, 0)",
    "greatest(box.west - lon, lon - box.east, 0)",
)
_LAT_EDGE_DISTANCES_SQL = "(abs(lat - box.south), abs(lat - box.north))"
_LON_EDGE_DISTANCES_SQL = "(abs(lon - box.west), abs(lon - box.east))"
_DISTANCE_UPPER_BOUNDS_SQL = ", ".join(
    _squared_distance_sql(
        lat_func + _LAT_EDGE_DISTANCES_SQL, lon_func + _LON_EDGE_DISTANCES_SQL
    )
    for lat_func, lon_func in (("least", "greatest"), ("greatest", "least"))
)


@dataclass(frozen=True)
class SiteIndex:
    """Spatial index over sites with ``site_lat`` and ``site_lon`` coordinates."""

    sites: DataFrame
    by: Sequence[str]
    has_small_groups: bool

    @classmethod
    def of(cls, sites: DataFrame, by: Sequence[str] = ()) -> Self:
        """Index sites with unique coordinates; only rows with equal ``by`` keys are compared."""
        sites = drop_incomplete(sites, ["site_lat", "site_lon", *by])
        large_groups = (
            sites.groupBy(*by).count().filter(F.col("count") > _MOST_SITES_PER_TASK)
        )
        return cls(sites, by, bool(by) and large_groups.isEmpty())

    @cached_property
    def cells(self) -> DataFrame:
        """The child bounding ``boxes`` per group and ``cell``, materialized on first access."""
        cell_pairs = ", ".join(
            _cell_id_sql(width) for pair in pairwise(_CELL_WIDTHS) for width in pair
        )
        box_sql = """struct(inner_cell, min(site_lat) AS south, max(site_lat) AS north,
            min(site_lon) AS west, max(site_lon) AS east) AS box"""
        cells = (
            self.sites.selectExpr(
                "*",
                f"stack({len(_CELL_WIDTHS) - 1}, {cell_pairs}) AS (cell, inner_cell)",
            )
            .groupBy(*self.by, "cell", "inner_cell")
            .agg(F.expr(box_sql))
            .groupBy(*self.by, "cell")
            .agg(F.expr("collect_list(box) AS boxes"))
        )
        return broadcast_if_small(materialize(cells, "cells"))

    def candidates(self, targets: DataFrame, within: float = math.inf) -> DataFrame:
        """Join each target to the sites of every leaf cell that may contain its nearest site."""
        join_keys = [*self.by, "cell"]
        root_cell_sql = "if(lat + lon IS NULL, NULL, 0L) AS cell"
        frontier = targets.selectExpr(
            "*", root_cell_sql, f"double('{within**2}') AS bound"
        )
        bound_sql = f"aggregate(boxes, bound, (best, box) -> least(best, {_DISTANCE_UPPER_BOUNDS_SQL}))"
        children_sql = f"explode_outer(filter(boxes, box -> {_BOX_MIN_DISTANCE_SQL} <= bound).inner_cell) AS cell"
        for _ in _CELL_WIDTHS[1:]:
            joined = frontier.join(self.cells, join_keys, "left").withColumn(
                "bound", F.expr(bound_sql)
            )
            frontier = joined.select(*targets.columns, "bound", F.expr(children_sql))
        sites = broadcast_if_small(self.sites).withColumn(
            "cell", F.expr(_cell_id_sql(_CELL_WIDTHS[-1]))
        )
        return frontier.join(sites, join_keys, "left")

    def nearest(self, targets: DataFrame, within: float = math.inf) -> DataFrame:
        """Join each distinct target, located by ``lat`` and ``lon``, to its nearest site.

        Distance is Euclidean, in degrees. Ties are broken by sorting on the site columns in
        order. A target with no site, or none ``within`` the limit, is kept with null site columns.
        """
        if self.has_small_groups:
            return find_nearest_in_groups(targets, self.sites, self.by, within)
        site_cols = [name for name in self.sites.columns if name not in self.by]
        site_struct = (
            f"struct({_SITE_DISTANCE_SQL} AS squared_distance, {', '.join(site_cols)})"
        )
        return (
            self.candidates(targets, within)
            .groupBy(*targets.columns)
            .agg(
                F.expr(
                    f"min(if({_SITE_DISTANCE_SQL} <= bound, {site_struct}, NULL)) AS nearest"
                )
            )
            .select(*targets.columns, *(f"nearest.{name}" for name in site_cols))
        )


def find_nearest_site(
    targets: DataFrame,
    sites: DataFrame,
    by: Sequence[str] = (),
    within: float | None = None,
) -> DataFrame:
    """Build a single-use index over ``sites`` and run ``SiteIndex.nearest`` on it."""
    return SiteIndex.of(sites, by).nearest(
        targets, math.inf if within is None else within
    )


def _cell_id_sql(width: float) -> str:
    """Return SQL for a site's cell ID. Hash collisions are safe: the cells are searched together."""
    if width == math.inf:
        return "0L"
    return f"xxhash64({width}d, floor(site_lat / {width}d), floor(site_lon / {width}d))"
