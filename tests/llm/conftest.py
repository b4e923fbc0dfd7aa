from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railclock.operators import joins


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    columns = pq.read_table(Path(sample_dir, "documents.parquet")).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def large_spark(sliced_spark, monkeypatch):
    """A session in which no table is broadcastable, so every join uses its large-table strategy."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    return sliced_spark
