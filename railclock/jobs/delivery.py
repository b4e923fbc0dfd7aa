"""Ingest an incremental delivery of corrected, late-arriving and backfilled trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.datasets.tables import Tables
from railclock.datasets.trips import clean_trips
from railclock.jobs.journal import REPLACED, MergeJournal
from railclock.operators.joins import broadcast_if_small
from railclock.schemas import TRIP_KEY
from railclock.sources.files import join_path
from railclock.sources.lines import (
    LINE_COLUMNS,
    OK,
    parse_file_headers,
    parse_lines,
    read_delivery,
)
from railclock.sources.parquet import write_table
from railclock.sources.scratch import materialize
from railclock.units import only_units, units_in

log = logging.getLogger(__name__)


def validate_delivery(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate file headers, parse the lines once and return them as written to ``output_dir``.

    ``headers.parquet`` lists each file's missing columns. ``lines.parquet`` is partitioned by
    status: ``ok`` holds the valid, typed rows, and the other partitions quarantine invalid lines
    with their raw text.
    """
    headers = write_table(
        parse_file_headers(lines), join_path(output_dir, "headers.parquet")
    )
    for invalid_header in headers.filter(F.array_size("missing") > 0).toLocalIterator():
        log.warning(
            "%s lacks the columns %s",
            invalid_header.file_name,
            ", ".join(invalid_header.missing),
        )
    path = join_path(output_dir, "lines.parquet")
    return write_table(parse_lines(lines, headers), path, ["status"], rebalance=False)


def get_accepted_events(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines as stop events."""
    valid_lines = validated_lines.filter(F.col("status") == OK).drop(
        "status", "line_text", "file_name"
    )
    return valid_lines.withColumnRenamed("line_order", "source_order")


def get_quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return validated_lines.filter(F.col("status") != OK).select(
        *LINE_COLUMNS, "status", "line_text"
    )


def merge_delivery(
    spark: SparkSession, input_dir: str, clean_dir: str, validation_dir: str
) -> DataFrame:
    """Validate the delivered files, upsert their trips and return the result of ``merge_trips``."""
    validated_lines = validate_delivery(read_delivery(spark, input_dir), validation_dir)
    for status, n_lines in sorted(validated_lines.groupBy("status").count().collect()):
        log.info("%s: %d lines", status, n_lines)
    return merge_trips(
        Tables(spark, clean_dir), clean_trips(get_accepted_events(validated_lines))
    )


def merge_trips(clean: Tables, updates: DataFrame) -> DataFrame:
    """Upsert whole trips by trip key and return each key's ``outcome``: replaced or added.

    Only the affected service/year partitions are read, once, and the keys of a small delivery are
    broadcast to avoid a shuffle. The merged partitions are written to a journal first and then
    copied into the table, so no stored trip is lost if the job fails during the partition swap:
    the next job completes the pending copy before it starts.
    """
    journal = MergeJournal(clean)
    journal.publish_pending()

    updates = materialize(updates, "delivered")
    existing = only_units(clean.read_stored("trips"), units_in(updates))
    key_columns = list(TRIP_KEY)
    update_keys = broadcast_if_small(
        updates.selectExpr(*key_columns, f"'{REPLACED}' AS fate")
    )
    tagged_existing = existing.join(update_keys, key_columns, "left").fillna(
        "kept", subset=["fate"]
    )

    merged = journal.record(
        tagged_existing.unionByName(updates.withColumn("fate", F.lit("added")))
    )
    journal.publish_pending()
    outcome = F.expr(
        f"if(bool_or(fate = '{REPLACED}'), 'replaced', 'added') AS outcome"
    )
    return merged.filter("fate != 'kept'").groupBy(*key_columns).agg(outcome)
