"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName
from railclock.sources.sizes import input_within_limits

# A table is broadcast only if its input files are within these limits.
BROADCAST_BYTES = 10 * 2**20
BROADCAST_ROWS = 1_000_000

# Target number of rows per salt bucket, and the maximum number of buckets per group.
_ROWS_PER_SALT_BUCKET = 100
_MAX_SALT_BUCKETS = 100_000

# Salt only the largest groups to bound the broadcast. Any other group has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def broadcast_if_small(table: DataFrame, growth: int = 1) -> DataFrame:
    """Add a broadcast hint to the small side of a join if it passes ``is_broadcastable``.

    Broadcasting avoids shuffling the large side, however skewed its keys are. Otherwise Spark
    shuffles both sides and splits skewed partitions at runtime.
    """
    return F.broadcast(table) if is_broadcastable(table, growth) else table


def is_broadcastable(table: DataFrame, growth: int = 1) -> bool:
    """Return whether the table's input size, times ``growth``, is within the broadcast limits.

    Row count is checked as well as bytes, because highly repetitive data compresses very well.
    """
    return input_within_limits(table, BROADCAST_ROWS / growth, BROADCAST_BYTES / growth)


def salted_join_to_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    row_id: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's columns, salting hot keys to avoid skew.

    ``groups`` has one row per key, with the group's row count in ``size``. It is read twice, so it
    should be materialized. The join is null-safe.

    Rows with a hot key are salted by a hash of ``row_id``, and the matching group row is replicated
    once per salt value. All other keys have a single salt value and cost the same as a plain join.
    """
    key_hash = F.xxhash64(*keys)
    num_buckets = F.least(
        F.ceil(F.max(size) / _ROWS_PER_SALT_BUCKET), F.lit(_MAX_SALT_BUCKETS)
    )
    hot_keys = (
        groups.filter(F.col(size) > _ROWS_PER_SALT_BUCKET)
        .groupBy(key_hash.alias("key_hash"))
        .agg(num_buckets.alias("n_pieces"))
        .orderBy(F.desc("n_pieces"), "key_hash")
        .limit(_MAX_HOT_KEYS)
    )

    def add_bucket_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("key_hash", key_hash)
        return hashed.join(F.broadcast(hot_keys), "key_hash", "left").fillna(
            1, subset=["n_pieces"]
        )

    salt = F.when(
        F.col("n_pieces") > 1, F.pmod(F.xxhash64(row_id), "n_pieces")
    ).otherwise(0)
    salted = add_bucket_count(rows).withColumn("salt", salt)
    replicated = add_bucket_count(groups).withColumn(
        "salt", F.expr("explode(sequence(0, n_pieces - 1))")
    )

    salt_conditions = [
        F.col(f"row.{name}") == F.col(f"group.{name}") for name in ("key_hash", "salt")
    ]
    key_conditions = [
        F.col(f"row.{name}").eqNullSafe(F.col(f"group.{name}")) for name in keys
    ]
    joined = salted.alias("row").join(
        replicated.alias("group"), [*salt_conditions, *key_conditions], how
    )
    return joined.select(
        *(f"row.{name}" for name in rows.columns),
        *(f"group.{name}" for name in groups.columns if name not in keys),
    )
