"""General-purpose column helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def as_column(column: ColumnOrName) -> Column:
    """Return a Column for either a Column or a column name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true for rows where all of the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def non_null_count(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are non-null in each row."""
    return F.expr(
        " + ".join(f"int({quote_identifier(name)} IS NOT NULL)" for name in columns)
    )


def recode(column: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up values in a small map literal; unmapped values become null."""
    map_args = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*map_args), as_column(column))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double, else null; a cast alone accepts 'NaN' or '1d'."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
