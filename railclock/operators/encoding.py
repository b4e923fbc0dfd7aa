"""Numeric encoding of string, boolean and temporal columns for numeric-only analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import quote_identifier
from railclock.operators.joins import is_broadcastable, salted_join_to_groups
from railclock.operators.profiles import unpivot_sections
from railclock.operators.ranking import add_row_numbers
from railclock.sources.files import join_path
from railclock.sources.literals import create_literal_table
from railclock.sources.parquet import write_table
from railclock.sources.scratch import materialize, create_scratch_dir

NULL_CODE = -1

_EPOCH_SQL_BY_TYPE = {
    "date": "unix_date({}) * 86400d",
    "timestamp_ntz": "CAST({} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))",
}


def ordinal_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each string with its 0-based index in the column's sorted distinct values.

    Nulls become -1. A column may have very high cardinality, so its dictionary is broadcast only if
    it is small; otherwise the join salts its frequent values. ``df`` is read twice.
    """
    dictionaries_dir = _materialize_dictionaries(df, columns)
    reader = df.sparkSession.read.schema(
        "group_value string, count bigint, code bigint"
    )
    encoded_df = df
    for name in columns:
        path = join_path(dictionaries_dir, f"section={name}")
        dictionary = reader.parquet(path).toDF(name, f"{name}_rows", f"{name}_ordinal")
        if is_broadcastable(dictionary):
            encoded_df = encoded_df.join(F.broadcast(dictionary), name, "left")
        else:
            row_struct = F.struct(*df.columns)
            encoded_df = salted_join_to_groups(
                encoded_df, dictionary, [name], f"{name}_rows", row_struct, "left"
            )
    code_exprs = {
        name: f"coalesce({name}_ordinal, {NULL_CODE}) AS {name}" for name in columns
    }
    return encoded_df.selectExpr(*(code_exprs.get(name, name) for name in df.columns))


def encode_as_numeric(df: DataFrame) -> DataFrame:
    """Convert strings to ordinal codes, booleans to 0/1, and dates and times to epoch seconds."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    numeric_exprs = {
        name: F.expr(
            _EPOCH_SQL_BY_TYPE.get(dtype, "{}").format(quote_identifier(name))
        ).cast("double")
        for name, dtype in df.dtypes
        if name not in string_cols
    }
    converted_df = df.withColumns(numeric_exprs)
    return (
        ordinal_encode(materialize(converted_df, "numbers"), string_cols)
        if string_cols
        else converted_df
    )


def _materialize_dictionaries(df: DataFrame, columns: Sequence[str]) -> str:
    """Build all dictionaries in one distributed sort and write one partition per column."""
    values = unpivot_sections(df, columns, keep=[]).filter("group_value IS NOT NULL")
    counts = values.groupBy("section", "group_value").count()
    codes_df = add_row_numbers(counts, ["group_value"], within="section", name="code")
    # A null entry ensures the partition directory exists even for a column with no values.
    null_entries = [(name, None, 0, NULL_CODE) for name in columns]
    entries = codes_df.union(
        create_literal_table(df.sparkSession, null_entries, dict(codes_df.dtypes))
    )
    output_dir = join_path(create_scratch_dir(df.sparkSession, "dictionaries"), "table")
    write_table(entries, output_dir, ["section"], rebalance=False)
    return output_dir
