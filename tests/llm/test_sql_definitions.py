"""Tests that queries expressible in plain SQL match their reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from railclock.llm import queries
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize(
    "query", [queries.deduplicated_passages, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(sample_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(
            queries.get_reference_sql(query.__name__)
        ).to_arrow_table()
    assert_tables_equal(query(spark, sample_dir).toArrow(), expected)
