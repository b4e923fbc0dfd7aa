"""Upper bounds on DataFrame input size, from file sizes and footers without scanning any rows."""

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame

from railclock.sources.files import HadoopFileSystem

# Footers are read sequentially, so inputs with more files than this are treated as large.
_MAX_FILES_TO_MEASURE = 200


def input_within_limits(df: DataFrame, max_rows: float, max_bytes: float) -> bool:
    """Return whether the inputs of ``df`` are known to be within the row and byte limits.

    Only file sources count towards the row limit. A DataFrame with no input files has an unknown
    size and returns False.
    """
    if estimate_input_bytes(df) > max_bytes:
        return False
    paths = [unquote(uri) for uri in df.inputFiles()]
    if not 0 < len(paths) <= _MAX_FILES_TO_MEASURE:
        return False
    row_bounds = (
        HadoopFileSystem(df.sparkSession, path).most_rows(path) for path in paths
    )
    return all(total <= max_rows for total in accumulate(row_bounds))


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the size estimates of the plan's leaf nodes, including cached and generated sources.

    Spark reports a very large default for sources of unknown size.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
