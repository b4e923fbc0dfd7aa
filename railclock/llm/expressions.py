"""Text and array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Replaces null ids when ordering documents by id, so that they sort last.
MAX_ID = 2**63 - 1


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def characters(text: ColumnOrName) -> Column:
    """Split text into code points. Null yields an empty array."""
    return F.array_remove(F.split(text_or_empty(text), ""), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are less than ``limit``, using binary search."""
    top_bit = F.floor(F.log2(F.size(sorted_array) + 1)).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) < limit, next_count
        ).otherwise(count)

    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), search_step)
