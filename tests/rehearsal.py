"""Test harness for running a streaming query one input file at a time."""

from itertools import count

import pyarrow.parquet as pq

from railclock import schemas
from railclock.streaming.feed import StreamConfig
from tests.rows import make_arrow_table


class StreamHarness:
    """Writes one input file at a time and restarts the streaming query to process each."""

    def __init__(self, spark, root, start, schema=schemas.STOP_EVENTS):
        self._inbox = root / "inbox"
        self._root = root
        self._numbers = count()
        self._inbox.mkdir()
        self._start, self._schema = start, schema
        self.feed = StreamConfig(spark, str(self._inbox), str(root), state_partitions=2)

    def deliver(self, *rows):
        path = self._inbox / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._schema, rows), path)
        self._start(self.feed).awaitTermination()

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self._root / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()
