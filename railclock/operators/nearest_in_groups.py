"""Exact nearest-site join for many small groups, such as hourly weather readings."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_in_groups(
    targets: DataFrame, sites: DataFrame, by: Sequence[str], within: float
) -> DataFrame:
    """Compute ``SiteIndex.nearest`` with a single shuffle on ``by``.

    Each group's sites are sorted before its targets, so a task buffers the sites of only one group
    while streaming through the targets.
    """
    target_cols = targets.columns
    site_cols = [name for name in sites.columns if name not in by]

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_sites = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffered_sites, batch])
            is_target, lat, lon, site_lat, site_lon = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("is_target", "lat", "lon", "site_lat", "site_lon")
            )
            coords = np.array([lat, lon], float)
            site_coords = np.array([site_lat, site_lon], float)
            filled_coords = np.where(np.isnan(coords), 0, coords)
            nearest_idx = np.full(len(rows), -1)
            group_starts = _find_group_starts(rows.select(by))
            target_starts = group_starts + np.add.reduceat(
                ~is_target, group_starts, dtype=np.int64
            )
            group_bounds = np.c_[
                group_starts, target_starts, np.r_[group_starts[1:], len(rows)]
            ]
            for start, split, stop in group_bounds.tolist():
                if start < split < stop:
                    local_idx = _find_nearest_indices(
                        filled_coords[:, split:stop], site_coords[:, start:split]
                    )
                    nearest_idx[split:stop] = start + local_idx
            buffered_sites = [rows[group_starts[-1] : target_starts[-1]]]

            has_match = (nearest_idx >= 0) & (
                _squared_norm(coords - site_coords[:, nearest_idx]) <= within**2
            )
            matches = rows.select(site_cols).take(
                pa.array(nearest_idx[is_target], mask=~has_match[is_target])
            )
            columns = [
                *rows.select(target_cols).filter(is_target).columns,
                *matches.columns,
            ]
            yield pa.record_batch(columns, [*target_cols, *site_cols])

    tagged_targets = targets.distinct().withColumn("is_target", F.lit(True))
    combined = tagged_targets.unionByName(
        sites.withColumn("is_target", F.lit(False)), allowMissingColumns=True
    )
    sorted_df = combined.repartition(*by).sortWithinPartitions(
        *by, "is_target", *site_cols
    )
    return sorted_df.mapInArrow(
        search_partition, combined.select(*target_cols, *site_cols).schema
    )


def _find_group_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of equal keys; nulls never compare equal."""
    change_masks = [
        pc.not_equal(key[1:], key[:-1]).fill_null(True) for key in keys.columns
    ]
    key_changed = np.any(
        [mask.to_numpy(zero_copy_only=False) for mask in change_masks], axis=0
    )
    return np.flatnonzero(np.r_[True, key_changed])


def _find_nearest_indices(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest site, taking the lowest index on ties.

    Both arrays have a latitude row and a longitude row. Sites are packed into bounding boxes. The
    nearest box gives each point an upper bound on the distance, and boxes beyond it are pruned.
    """
    num_sites = sites.shape[1]
    box_size = math.isqrt(num_sites)
    lat_order = sites[0].argsort()
    lat_bands = np.arange(num_sites) // (box_size * math.isqrt(box_size))
    order = lat_order[np.lexsort((sites[1, lat_order], lat_bands))]
    boxes = order.take(
        np.arange(num_sites + -num_sites % box_size), mode="clip"
    ).reshape(-1, box_size)
    box_coords = sites.take(boxes, axis=1)
    points = points[:, :, None]

    box_min = box_coords.min(axis=2)[:, None]
    box_max = box_coords.max(axis=2)[:, None]
    box_distances = _squared_norm(
        np.maximum(np.maximum(box_min - points, points - box_max), 0)
    )
    upper_bound = _squared_norm(
        points - box_coords.take(box_distances.argmin(axis=1), axis=1)
    ).min(axis=1)
    point_idx, box_idx = np.nonzero(box_distances <= upper_bound[:, None])

    distances = _squared_norm(
        points.take(point_idx, axis=1) - box_coords.take(box_idx, axis=1)
    )
    offsets = point_idx.searchsorted(np.arange(len(upper_bound))) * box_size
    min_distances = np.minimum.reduceat(distances.ravel(), offsets)
    tied_idx = np.where(
        distances == min_distances[point_idx, None], boxes[box_idx], num_sites
    )
    return np.minimum.reduceat(tied_idx.ravel(), offsets)


def _squared_norm(deltas: np.ndarray) -> np.ndarray:
    return deltas[0] * deltas[0] + deltas[1] * deltas[1]
