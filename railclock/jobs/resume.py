"""Resumable batch load of yearly files that can safely be interrupted at any point."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from railclock.datasets.tables import Tables
from railclock.jobs.ledger import LoadLedger
from railclock.jobs.trip_load import UnitLoad, load_on_record
from railclock.operators.profiles import late_count_aggregates, late_rates
from railclock.schemas import PARTITION_COLUMNS
from railclock.sources.literals import create_literal_table
from railclock.units import Unit


def resume_load(
    read_events: Callable[[Sequence[Unit]], DataFrame],
    clean: Tables,
    units: Sequence[Unit],
    reload: bool = False,
    units_per_commit: int = 12,
) -> list[UnitLoad]:
    """Load the ``units`` that have not completed yet, or all of them if ``reload`` is set.

    Units are loaded oldest year first. An interruption loses at most ``units_per_commit`` units of
    work. All inputs are opened before the first write, so a missing file leaves no partial output.
    """
    ledger = LoadLedger(clean)
    completed = set() if reload else set(ledger.finished())
    pending = sorted(
        set(units) - completed, key=lambda unit: (unit.file_year, unit.service)
    )
    events_by_batch = {
        batch: read_events(batch) for batch in batched(pending, units_per_commit)
    }

    run_id, loads = ledger.begin_run(), []
    for batch, events in events_by_batch.items():
        loads += load_on_record(events, clean, batch, run_id)
    return loads


def get_load_status(clean: Tables) -> DataFrame:
    """Return the input row count, stored and late trip counts, and last run per completed unit."""
    ledger_entries = create_literal_table(
        clean.spark,
        [(*unit, *state) for unit, state in LoadLedger(clean).finished().items()],
        {
            "service": "string",
            "file_year": "int",
            "n_events": "bigint",
            "last_run": "int",
        },
    )
    trip_counts = late_rates(
        clean.read_stored("trips"),
        PARTITION_COLUMNS,
        thresholds=[],
        extra=late_count_aggregates([5]),
    )
    status = ledger_entries.join(trip_counts, list(PARTITION_COLUMNS), "left").fillna(0)
    return status.select(
        *PARTITION_COLUMNS, "n_events", "n_trips", "n_late_5", "last_run"
    )
