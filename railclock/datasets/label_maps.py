"""Manually maintained label mappings, stored as rows of map_name, from_label and to_label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.operators.joins import broadcast_if_small

# Placeholder corridor for activities that do not identify a rail line.
UNSPECIFIED_CORRIDOR = "Inconnu"


def apply_label_map(
    df: DataFrame,
    label_maps: DataFrame,
    map_name: str,
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Add ``target_col`` by looking up ``source_col`` in the named mapping; null if unmapped."""
    mapping = label_maps.filter(F.col("map_name") == map_name).select(
        "from_label", "to_label"
    )
    return df.join(
        broadcast_if_small(mapping.toDF(source_col, target_col)), source_col, "left"
    )


def classify_corridor(trips: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Add ``corridor`` from the arrival activity, or from ``dest_region`` if unspecified."""
    mapped = apply_label_map(trips, label_maps, "corridor", "arr_activity", "corridor")
    mapped = apply_label_map(
        mapped, label_maps, "corridor_override", "dest_region", "by_region"
    )
    region_override = F.when(
        F.col("corridor") == UNSPECIFIED_CORRIDOR, F.col("by_region")
    )
    return mapped.withColumn("corridor", F.coalesce(region_override, "corridor")).drop(
        "by_region"
    )
