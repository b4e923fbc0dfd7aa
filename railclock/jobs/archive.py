"""Archive raw tables as Parquet and rebuild job inputs from the archive."""

from collections.abc import Sequence
from functools import partial

from railclock.datasets.tables import TABLE_SPECS, Source, Tables
from railclock.jobs.journal import MergeJournal
from railclock.parallel import run_concurrently
from railclock.sources import layouts
from railclock.sources.csv_files import write_csv
from railclock.sources.files import join_path
from railclock.sources.scratch import create_scratch_dir
from railclock.sources.yearly_files import read_stop_events
from railclock.units import Unit

# Raw lookup tables that trip reports read without cleaning.
REPORT_LOOKUPS = (
    "departments",
    "label_maps",
    "holidays",
    "period_notes",
    "activity_ref",
    "regularity",
)


def archive_stop_events(
    archive: Tables,
    input_dir: str,
    units: Sequence[Unit],
    exact: bool = False,
    line_breaks: bool = False,
) -> None:
    """Archive the raw yearly CSV files with all columns, for audits and per-stop delay analysis."""
    columns = list(layouts.STOP_EVENTS.headers)
    events = read_stop_events(
        archive.spark, input_dir, units, columns, exact, line_breaks
    )
    archive.replace("stop_events", events, units)


def export_table(tables: Tables, name: str, output_dir: str) -> str:
    """Export a table losslessly as CSV in its publisher's layout and return the path."""
    path = join_path(output_dir, f"{name}.csv")
    write_csv(tables.read(name), path, layouts.PLAIN_TABLES[name])
    return path


def build_clean_folder(
    raw: Tables, clean: Tables, names: Sequence[str] = tuple(TABLE_SPECS)
) -> None:
    """Rebuild clean tables from the archive and copy the lookup tables that reports join to."""
    MergeJournal(clean).publish_pending()
    lookups = [
        name
        for name in REPORT_LOOKUPS
        if raw.find(name) not in (None, clean.path(name))
    ]
    # Open all inputs before the first write, so a missing input fails without partial output.
    tables = {name: raw.derive(name) for name in names} | {
        name: raw.read(name) for name in lookups
    }
    run_concurrently(
        clean.spark, *(partial(clean.write, name, df) for name, df in tables.items())
    )


def ensure_stored(tables: Tables, *names: str) -> Source:
    """Return a source in which the named clean tables are materialized.

    Reuses the existing source if it contains them all; otherwise writes them to a new scratch
    directory. The tables are built concurrently so that small ones do not leave the cluster idle.
    """
    if all(map(tables.holds, names)):
        return tables.source
    clean = Tables(tables.spark, create_scratch_dir(tables.spark, "clean"))

    def materialize_table(name: str) -> None:
        clean.write(name, tables.read(name))

    run_concurrently(
        tables.spark, *(partial(materialize_table, name) for name in names)
    )
    return clean.folder
