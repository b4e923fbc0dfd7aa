"""A Parquet table for streaming upserts whose cost scales with the changes, not the table size."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railclock.schemas import Schema, to_ddl
from railclock.sources.files import HadoopFileSystem, join_path
from railclock.sources.literals import create_literal_table
from railclock.sources.parquet import is_complete, write_table

_PART_DIR_PATTERN = re.compile(r"(changes|compacted)-(\d+)")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which the latest row for each key is the current version.

    Each batch writes its changed rows to its own directory. A replayed batch overwrites that
    directory, so writes are idempotent, and incomplete directories are ignored. Key columns must
    be non-null and include ``dated_by``, which determines each row's day partition.

    Every ``compact_every`` batches, compaction rewrites only the day partitions that changed,
    which bounds read cost. Rows that fail the ``keep`` predicate are treated as tombstones.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    key: Sequence[str]
    dated_by: str
    keep: str = "true"
    compact_every: int = 50
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch with one row per changed key and return the rows read back from storage."""
        batch_path = self._write("changes", changes, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_path, batch_id)
            self._retire_own_parts()
        return self._scan([batch_path]).drop("batch_id")

    def read(
        self, before: int | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one ``before`` a batch, optionally only for ``days``."""
        compacted_paths, change_paths = self._live_parts(before)
        changes = self._scan(change_paths)
        if days is not None:
            changes = changes.filter(F.col(self.dated_by).cast("date").isin(list(days)))
            compacted_paths = {
                day: compacted_paths[day] for day in days if day in compacted_paths
            }
        return self._merged(compacted_paths.values(), changes).filter(self.keep)

    def days_in(self, df: DataFrame) -> list[date]:
        """Collect the distinct dates in ``df``. There is at most one result per calendar day."""
        return [
            day
            for (day,) in df.selectExpr(f"date({self.dated_by})").distinct().collect()
        ]

    def superseded(self) -> list[str]:
        """List obsolete directories that neither readers nor a replayed batch need.

        A running stream deletes the ones it wrote itself, one compaction after they are
        superseded. Directories from earlier runs are left to the owner's retention policy.
        """
        fs = HadoopFileSystem(self.spark, self.folder)
        parts = self._parts(before=None)
        latest_batch_id = max((batch_id for batch_id, _, _ in parts), default=0)
        compacted_paths, change_paths = self._live_parts(before=latest_batch_id)
        live_paths = {*compacted_paths.values(), *change_paths}
        obsolete_paths = []
        for batch_id, part_type, path in parts:
            day_names = fs.names(path) if part_type == "compacted" else ()
            day_paths = [join_path(path, name) for name in day_names]
            if batch_id < latest_batch_id and path not in live_paths:
                stale_paths = [
                    day_path for day_path in day_paths if day_path not in live_paths
                ]
                obsolete_paths += [path] if stale_paths == day_paths else stale_paths
        return obsolete_paths

    def _merged(
        self, compacted_paths: Collection[str], changes: DataFrame
    ) -> DataFrame:
        # Deduplicate with lead(): a rank filter would make each scan task sort before the shuffle.
        # That gains little, as keys are unique per batch, and the rows can exceed task memory.
        next_batch_id = F.lead("batch_id").over(
            Window.partitionBy(*self.key).orderBy("batch_id")
        )
        latest = changes.withColumn("replaced_in", next_batch_id).filter(
            "replaced_in IS NULL"
        )
        latest = latest.drop("replaced_in")
        if compacted_paths:
            compacted = self._scan(list(compacted_paths)).filter(self.keep)
            latest = latest.unionByName(
                compacted.join(changes, list(self.key), "left_anti")
            )
        return latest.select(*self.schema)

    def _compact(self, batch_path: str, batch_id: int) -> None:
        """Rewrite changed days, keeping new tombstones so an emptied day still gets a directory."""
        compacted_paths, change_paths = self._live_parts(before=batch_id)
        changes = self._scan([*change_paths, batch_path])
        affected_paths = [
            compacted_paths[day]
            for day in self.days_in(changes)
            if day in compacted_paths
        ]
        self._write(
            "compacted", self._merged(affected_paths, changes), batch_id, ["day"]
        )

    def _retire_own_parts(self) -> None:
        fs = HadoopFileSystem(self.spark, self.folder)
        for path in self.superseded():
            if self._written & {path, path.rpartition("/")[0]}:
                fs.remove(path)
                self._written.discard(path)

    def _write(
        self,
        part_type: str,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
    ) -> str:
        day_exprs = (f"date({self.dated_by}) AS {name}" for name in partition_by)
        path = join_path(self.folder, f"{part_type}-{batch_id:010d}")
        write_table(
            df.selectExpr(*self.schema, f"{batch_id}L AS batch_id", *day_exprs),
            path,
            partition_by,
        )
        self._written.add(path)
        return path

    def _parts(self, before: int | None) -> list[tuple[int, str, str]]:
        names = HadoopFileSystem(self.spark, self.folder).names(self.folder)
        matches = filter(None, map(_PART_DIR_PATTERN.fullmatch, names))
        parts = (
            (int(match[2]), match[1], join_path(self.folder, match[0]))
            for match in matches
        )
        return sorted(part for part in parts if before is None or part[0] < before)

    def _live_parts(self, before: int | None) -> tuple[dict[date, str], list[str]]:
        """Return each day's latest compacted path and the change paths since the last compaction.

        Incomplete writes are excluded from both.
        """
        fs, paths_by_day, change_paths = (
            HadoopFileSystem(self.spark, self.folder),
            {},
            [],
        )
        for _, part_type, path in self._parts(before):
            if part_type == "changes":
                change_paths.append(path)
            elif is_complete(fs, path):
                change_paths = []
                for name in fs.names(path):
                    paths_by_day[date.fromisoformat(name.removeprefix("day="))] = (
                        join_path(path, name)
                    )
        return paths_by_day, [path for path in change_paths if is_complete(fs, path)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = {**self.schema, "batch_id": "bigint"}
        if not paths:
            return create_literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)
