"""Skew-tolerant pairwise comparison within candidate groups, where one group may dominate a table.

Pairs are never materialized. Each group is partitioned into tiles of bounded size, each tile is
compared within a single task, and only the results are emitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.operators.joins import is_broadcastable, salted_join_to_groups
from railclock.sources.scratch import materialize
from railclock.sources.sizes import estimate_input_bytes

# A compacted table is written with at most one task per this many input bytes.
_BYTES_PER_TASK = 2**20
_MAX_TASKS = 2**31 - 1
# Compaction is not worthwhile for this many files or fewer, however small they are.
_SMALL_FILE_COUNT = 32

# Even groups that fit in one task are salted: one slice per this many members, up to the bucket count.
_SALT_MIN_MEMBERS = 100
_SALT_BUCKETS = 8


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` into a small number of files, assuming it is no larger than its input.

    Task and file counts scale with data size, even if the session does not coalesce small shuffle
    partitions. Spark retains metadata for every task, and a table with many files is not broadcast.
    """
    materialized = materialize(df.coalesce(_estimate_task_count(df)), label)
    n_files = _estimate_task_count(materialized)
    if len(materialized.inputFiles()) <= max(2 * n_files, _SMALL_FILE_COUNT):
        return materialized
    return materialize(materialized.coalesce(n_files), label)


def _estimate_task_count(df: DataFrame) -> int:
    return min(estimate_input_bytes(df) // _BYTES_PER_TASK + 1, _MAX_TASKS)


def join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, row_id_col: str
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per ``join_key`` and its ``n_rows`` count.

    ``groups`` is broadcast if it is small enough. Otherwise large groups are salted by ``row_id_col``.
    """
    if is_broadcastable(groups):
        return df.join(F.broadcast(groups), join_key)
    return salted_join_to_groups(df, groups, [join_key], "n_rows", row_id_col)


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return entries whose ``bucket`` has more than one ``member``, with the smallest as ``group``.

    Similar items collide in many buckets. Keying buckets by their smallest member merges most of
    these, which avoids comparing the same items repeatedly. ``entries`` is scanned twice.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("member").alias("group"),
        F.max("member").alias("last"),
        F.count("*").alias("n_rows"),
    )
    shared_buckets = buckets.filter(F.col("group") != F.col("last")).drop("last")
    joined = join_groups(
        entries, materialize_compacted(shared_buckets, "buckets"), "bucket", "member"
    )
    return joined.drop("bucket", "n_rows")


def assign_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Replicate each ``group``'s members across tiles so that every anchor-member pair shares a tile.

    ``members`` has ``group``, ``member``, ``weight`` and an ``anchor`` flag, and is scanned twice.
    Each ``tile`` holds a slice of the group's anchors, flagged ``anchor``, and a slice of all its
    members, flagged ``probe``. The total weight of a slice is roughly capped at ``tile_weight``.
    A small group forms a single tile, and a group without anchors produces none.
    """

    def count_slices(weight: Column) -> Column:
        n_by_weight = F.least(F.ceil(F.sum(weight) / tile_weight), F.count(weight))
        n_salt_buckets = F.least(
            F.ceil(F.count(weight) / _SALT_MIN_MEMBERS), F.lit(_SALT_BUCKETS)
        )
        return F.greatest(n_by_weight, n_salt_buckets)

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    grid_sizes = members.groupBy("group").agg(
        count_slices(F.when(F.col("anchor"), F.col("weight"))).alias("height"),
        count_slices(F.col("weight")).alias("width"),
        F.count("*").alias("n_rows"),
    )
    grids = materialize_compacted(grid_sizes.filter("height > 0"), "grids")
    member_row = F.pmod(F.xxhash64("member"), "height")
    member_column = F.pmod(F.xxhash64("member"), "width")
    probe_cells = F.transform(
        F.expr("sequence(0, height - 1)"), lambda row: make_cell(row, member_column)
    )
    anchor_cells = F.transform(
        F.expr("sequence(0, width - 1)"), lambda col: make_cell(member_row, col)
    )
    cells = F.when(F.col("anchor"), F.array_union(probe_cells, anchor_cells)).otherwise(
        probe_cells
    )
    exploded = join_groups(members, grids, "group", "member").withColumn(
        "cell", F.explode(cells)
    )
    return exploded.select(
        *(
            name
            for name in members.columns
            if name not in ("group", "weight", "anchor")
        ),
        F.xxhash64("group", "cell").alias("tile"),
        (F.col("anchor") & (F.col("cell.row") == member_row)).alias("anchor"),
        (F.col("cell.column") == member_column).alias("probe"),
    )
