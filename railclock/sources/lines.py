"""Strict parsing of stop-event deliveries that may contain malformed CSV.

Spark's CSV reader silently pads, truncates or drops malformed lines. This parser assigns every
line a status so that invalid records can be quarantined and sent back to the publisher.
"""

import logging
import re
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.functions.columns import parse_decimal, recode
from railclock.operators.joins import broadcast_if_small
from railclock.schemas import REQUIRED_COLUMNS, STOP_EVENTS, PARTITION_COLUMNS
from railclock.sources import layouts
from railclock.sources.csv_files import NULL_TOKENS
from railclock.sources.files import HadoopFileSystem, join_path
from railclock.sources.scratch import materialize
from railclock.sources.yearly_files import POSITION_SLACK, position_in_file

log = logging.getLogger(__name__)

OK = "ok"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

LINE_COLUMNS = ("line_order", "file_name", *PARTITION_COLUMNS)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_FIELD_OR_REST_PATTERN = rf"(?s)({_FIELD_PATTERN}(?=,)|.+),?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    "date": rf"\A{_DATE_PATTERN}\z",
    "timestamp_ntz": rf"\A{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d\z",
}

_TYPED_COLUMNS = tuple(
    name for name in REQUIRED_COLUMNS if STOP_EVENTS[name] != "string"
)

_DELIVERY_FILE_PATTERN = (
    r"^([A-Za-z0-9]+)_annuel_([0-9]{4})[A-Za-z0-9_.-]*\.csv(\.gz)?$"
)

# Delivery row numbers start below this value; yearly files (1984-2047) use twice this and above.
_SOURCE_ORDER_BASE = 2**61


def read_delivery(spark: SparkSession, directory: str) -> DataFrame:
    """Read the lines of every ``<service>_annuel_<year>*.csv[.gz]`` file in a directory.

    Any other file name raises an error, so no file is silently skipped. ``line_order`` follows
    file name order and starts at an offset derived from a content hash, so the same delivery
    always gets the same range and different deliveries get different ranges.
    """
    fs = HadoopFileSystem(spark, directory)
    paths = {
        name: join_path(directory, name) for name in _validate_file_names(fs, directory)
    }
    raw_lines = spark.read.text(list(paths.values()))
    file_name = F.col("_metadata.file_name")
    (content_hash,) = raw_lines.agg(
        F.sum(F.xxhash64(file_name, "value").cast("decimal(20, 0)"))
    ).first()
    range_sizes = (fs.size(path) + POSITION_SLACK for path in paths.values())
    file_offsets = accumulate(
        range_sizes, initial=int(content_hash or 0) % _SOURCE_ORDER_BASE
    )
    line_order = recode(file_name, dict(zip(paths, file_offsets))) + position_in_file()
    return raw_lines.select(
        line_order.alias("line_order"),
        file_name.alias("file_name"),
        F.regexp_extract(file_name, _DELIVERY_FILE_PATTERN, 1).alias("service"),
        F.regexp_extract(file_name, _DELIVERY_FILE_PATTERN, 2)
        .cast("int")
        .alias("file_year"),
        F.col("value").alias("line_text"),
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header position, field count, required column indexes and missing columns.

    The header is located by its minimum ``line_order`` and fetched with a semi join. Aggregating
    the line text directly would force Spark to sort the whole delivery.
    """
    header_keys = lines.groupBy("file_name").agg(
        F.min("line_order").alias("line_order")
    )
    header_keys = broadcast_if_small(materialize(header_keys, "starts"))
    header_lines = lines.join(header_keys, ["file_name", "line_order"], "left_semi")

    fields = _split_record(F.col("line_text"))
    names = F.when(_has_malformed_quoting(fields), F.array()).otherwise(
        F.transform(fields, _unquote_field)
    )
    required = F.lit([layouts.STOP_EVENTS.header(name) for name in REQUIRED_COLUMNS])
    positions = F.transform(
        required, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return header_lines.withColumn("names", names).select(
        "file_name",
        F.col("line_order").alias("header_order"),
        F.array_size("names").alias("n_fields"),
        positions.alias("positions"),
        F.array_except(required, "names").alias("missing"),
    )


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each data line into typed columns and assign it a validation ``status``.

    The status is the first match among ``bad_header`` (the file lacks a required column),
    ``bad_shape`` (malformed quoting or wrong field count), ``bad_value`` (invalid date, timestamp
    or distance) and ``ok``. The required columns are populated only for ``ok`` lines, and
    ``line_text`` only for the rest. Pass ``headers`` to reuse an already materialized result of
    ``parse_file_headers``.
    """
    if headers is None:
        headers = materialize(parse_file_headers(lines), "headers")
    records = lines.join(broadcast_if_small(headers), "file_name")
    records = records.filter("line_order > header_order")

    fields = F.col("fields")
    is_malformed = _has_malformed_quoting(fields) | (
        F.array_size(fields) != F.col("n_fields")
    )
    error_status = F.when(F.array_size("missing") > 0, BAD_HEADER).when(
        is_malformed, BAD_SHAPE
    )
    # Use higher-order functions: one expression per column generates code too large for the JIT.
    unquoted = F.transform(
        "positions", lambda index: _unquote_field(F.get(fields, index))
    )
    extracted = records.withColumn("fields", _split_record(F.col("line_text"))).select(
        *LINE_COLUMNS,
        "line_text",
        error_status.alias("fault"),
        F.transform(
            unquoted, lambda text: F.when(~text.isin(*NULL_TOKENS), text)
        ).alias("texts"),
    )

    raw_values = {
        name: F.get("texts", index) for index, name in enumerate(REQUIRED_COLUMNS)
    }
    typed = extracted.withColumns(
        {name: _try_cast(raw_values[name], name) for name in _TYPED_COLUMNS}
    )
    cast_failed = reduce(
        or_, (raw_values[name].isNotNull() & F.isnull(name) for name in _TYPED_COLUMNS)
    )
    status = F.coalesce("fault", F.when(cast_failed, BAD_VALUE).otherwise(OK))

    is_ok = F.col("status") == OK
    values = raw_values | {name: F.col(name) for name in _TYPED_COLUMNS}
    return typed.withColumn("status", status).select(
        *LINE_COLUMNS,
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in values.items()),
        F.when(~is_ok, F.col("line_text")).alias("line_text"),
    )


def _validate_file_names(fs: HadoopFileSystem, directory: str) -> list[str]:
    names = []
    for name in fs.names(directory):
        if fs.is_folder(join_path(directory, name)):
            log.warning(
                "%s is a folder and no part of the delivery in %s", name, directory
            )
        elif re.match(_DELIVERY_FILE_PATTERN, name):
            names.append(name)
        else:
            raise ValueError(
                f"{name} in {directory} is not named <service>_annuel_<year>*.csv[.gz]"
            )
    if not names:
        raise FileNotFoundError(f"No stop-event file in {directory}")
    return names


def _split_record(line: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes.

    If the quoting is malformed, the rest of the line becomes the last element. That element ends
    in a comma, which a valid field never does.
    """
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_OR_REST_PATTERN)
    )
    return F.when(line.contains('"'), tokens).otherwise(F.split(line, ","))


def _has_malformed_quoting(fields: Column) -> Column:
    return F.element_at(fields, -1).endswith(",")


def _unquote_field(field: Column) -> Column:
    stripped = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _try_cast(text: Column, column_name: str) -> Column:
    """Cast text to the column's type, or return null if it is invalid or in the wrong format."""
    data_type = STOP_EVENTS[column_name]
    if data_type in _PATTERNS_BY_TYPE:
        return F.when(
            text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type)
        )
    return parse_decimal(text)
