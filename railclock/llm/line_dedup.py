"""Exact and near-duplicate line removal across a corpus.

Exact duplicates are found by hash. Near duplicates come from an edit-distance self-join of the
distinct lines: each line is split into segments, lines that share a segment at a compatible offset
become candidates, and candidates are verified with banded edit distance. Only hashes are shuffled
until the candidates are known, and the documents are shuffled once.
"""

import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from railclock.functions.columns import quote_identifier
from railclock.llm.edit_distance import (
    SecondarySegmentIndex,
    max_allowed_edits,
    generate_segment_probes,
    min_indexable_length,
)
from railclock.llm.expressions import MAX_ID, let
from railclock.llm.groups import (
    join_groups,
    assign_tiles,
    find_shared_buckets,
    materialize_compacted,
)
from railclock.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    map_small_groups,
    iter_run_bounds,
    is_run_start,
    unpack_arrays,
)
from railclock.operators.joins import broadcast_if_small
from railclock.sources.scratch import materialize

# Rows are keyed by id and text hash. Lines are ordered by row key, then line number.
_ROW_KEY = ["rank", "version"]
_LINE_KEY = [*_ROW_KEY, "line_no"]
_LINE_KEY_SCHEMA = "rank long, version long, line_no int"

# Within a shard, each segment index entry is 32 bits: a hash plus these two flags.
_OWN, _SHARED, _FLAG_BITS = 1, 2, 2
_LINES_PER_SHARD = 100_000

# Maximum characters per side of a tile, and the overhead in characters added for each line.
_TILE_CHARACTERS = 1_500_000
_CHARS_PER_LINE = 20


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_length: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed`` and the cleaned ``text`` per row.

    A line is removed if it is within ``max_edits`` edits of an earlier line, ordered by ``doc_id``
    and line number. Lines are split on line feeds, numbered from 0 and stripped of surrounding
    whitespace for comparison. If the shorter of two lines is under ``min_length``, the edit limit
    decreases with its length: by default to 2 edits under 16 characters, 1 under 12 and 0 under 8,
    where a single edit produces a different word. ``min_length`` must be at least
    ``4 * (max_edits + 1)``. Blank lines are always kept.

    A null text stays null and has no lines, and null ids sort last. Rows with the same id are
    ordered by text hash; rows with the same id and text get the same result. Other columns are
    ignored.
    """
    marked_df = _mark_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_length
    )
    return marked_df.select(
        "others.doc_id",
        F.coalesce(F.array_size(_split_lines()), F.lit(0)).alias("n_lines"),
        F.size("removed").alias("n_removed"),
        "removed",
        _remaining_text().alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_length: int = 16
) -> DataFrame:
    """Deduplicate the lines of ``text`` as in ``remove_repeated_lines``, preserving all columns.

    A row is dropped if lines were removed from it and only whitespace remains.
    """
    cleaned_df = _mark_duplicate_lines(docs, max_edits, min_length).withColumn(
        "text", _remaining_text()
    )
    filtered_df = cleaned_df.filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"(?U)\S")
    )
    return filtered_df.select(
        *(
            c if c.lower() == "text" else f"others.{quote_identifier(c)}"
            for c in docs.columns
        )
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    return F.when(
        F.size("removed") > 0, let(_split_lines(), join_remaining_lines)
    ).otherwise(F.col("text"))


def _mark_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each row's ``text``, other columns (``others``) and ``removed`` line numbers."""
    if max_edits < 0 or min_length < min_indexable_length(max_edits):
        raise ValueError(
            "max_edits must not be negative, and min_length must allow its segments"
        )
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("rank"),
        F.xxhash64("text").alias("version"),
        F.col("text").alias("text"),
        F.struct(*(quote_identifier(name) for name in docs.drop("text").columns)).alias(
            "others"
        ),
    )
    schema = f"{_LINE_KEY_SCHEMA}, member long, check long, length int"
    lines_df = materialize(
        map_chunks(rows.drop("others"), _hash_chunk_lines, schema), "lines"
    )
    distinct_df = lines_df.groupBy("member", "check", "length").agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.count("*").alias("n_rows")
    )
    first_lines_df = materialize(distinct_df, "first-lines")

    candidates_df = _find_candidate_groups(
        rows, lines_df.count(), max_edits, min_length
    )
    near_duplicates_df = _find_near_duplicate_lines(
        rows, first_lines_df, candidates_df, max_edits, min_length
    )
    duplicates_df = _find_exact_duplicates(lines_df, first_lines_df).union(
        near_duplicates_df
    )
    removed_df = duplicates_df.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    empty_array = F.array().cast("array<int>")
    return rows.join(removed_df, _ROW_KEY, "left").withColumn(
        "removed", F.coalesce("removed", empty_array)
    )


def _find_exact_duplicates(lines_df: DataFrame, first_lines_df: DataFrame) -> DataFrame:
    digest = F.struct("member", "check").alias("digest")
    repeated_df = first_lines_df.filter("n_rows > 1").select(digest, "first", "n_rows")
    occurrences_df = lines_df.select(digest, F.struct(*_LINE_KEY).alias("place"))
    joined_df = join_groups(
        occurrences_df,
        materialize_compacted(repeated_df, "repeated"),
        "digest",
        "place",
    )
    return joined_df.filter("place != first").select("place.*")


def _find_candidate_groups(
    rows: DataFrame, n_lines: int, max_edits: int, min_length: int
) -> DataFrame:
    """Group distinct lines by shared segment; ``anchor`` marks the lines that own the segment."""
    n_shards = max(
        math.ceil(n_lines / _LINES_PER_SHARD),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    index_fn = partial(
        _index_segments, max_edits=max_edits, min_length=min_length, n_shards=n_shards
    )
    schema = "route long, shard long, entries binary, members binary"
    batches_df = map_chunks(rows.select("text"), index_fn, schema)
    matches_df = map_groups(
        batches_df, "route", _match_segments, "bucket long, member long, own boolean"
    )
    grouped = find_shared_buckets(
        materialize_compacted(matches_df, "segments")
    ).groupBy("group", "member")
    return materialize_compacted(
        grouped.agg(F.bool_or("own").alias("anchor")), "groups"
    )


def _find_near_duplicate_lines(
    rows: DataFrame,
    first_lines_df: DataFrame,
    candidates_df: DataFrame,
    max_edits: int,
    min_length: int,
) -> DataFrame:
    weight = (F.col("length") + _CHARS_PER_LINE).alias("weight")
    joined_df = first_lines_df.join(broadcast_if_small(candidates_df), "member")
    members_df = materialize_compacted(
        joined_df.select(*candidates_df.columns, weight, "first.*"), "members"
    )
    request = F.struct("line_no", "tile")
    tiles_df = assign_tiles(members_df, _TILE_CHARACTERS)
    requests_df = tiles_df.groupBy(*_ROW_KEY).agg(
        F.collect_list(request).alias("requests")
    )
    # This join reads the same columns as the line-removal join, so both reuse one shuffle.
    schema = f"{_LINE_KEY_SCHEMA}, tile long, line string"
    tile_lines_df = map_chunks(rows.join(requests_df, _ROW_KEY), _fetch_lines, schema)
    compare_fn = partial(_compare_tile, max_edits=max_edits, min_length=min_length)
    return map_small_groups(tile_lines_df, "tile", compare_fn, _LINE_KEY_SCHEMA)


def _split_and_strip_lines(text: str | None) -> list[str]:
    return [line.strip() for line in (text or "").split("\n")]


def _compute_line_hashes(lines: list[str]) -> np.ndarray:
    """Return two rows of 64-bit hashes. The first identifies a line during candidate generation,
    where collisions are harmless; together they form the key for exact deduplication.
    """
    return np.frombuffer(b"".join(map(xxh3_128_digest, lines)), "<i8").reshape(-1, 2).T


def _hash_chunk_lines(chunk: pa.RecordBatch) -> Columns:
    lines_by_row = map(_split_and_strip_lines, chunk["text"].to_pylist())
    non_blank = [
        (i, *item)
        for i, row_lines in enumerate(lines_by_row)
        for item in enumerate(row_lines)
        if item[1]
    ]
    row_indices, line_nos, lines = zip(*non_blank) if non_blank else ((), (), ())
    member_hashes, check_hashes = _compute_line_hashes(lines)
    row_keys = {
        name: chunk[name].take(pa.array(row_indices, pa.int32())) for name in _ROW_KEY
    }
    lengths = [len(line) for line in lines]
    return row_keys | {
        "line_no": line_nos,
        "member": member_hashes,
        "check": check_hashes,
        "length": lengths,
    }


def _index_segments(
    chunk: pa.RecordBatch, max_edits: int, min_length: int, n_shards: int
) -> Columns:
    """Hash the segments and probes of a chunk's distinct lines and pack them into batches by shard.

    When several lines in the chunk share a segment, only one is sent to the segment's shard. The
    rest are already known to be candidates and are routed separately, which prevents common
    segments from causing task skew.
    """
    distinct_lines = {
        line
        for text in chunk["text"].to_pylist()
        for line in _split_and_strip_lines(text)
    }
    fuzzy_lengths = {
        length
        for length in set(map(len, distinct_lines))
        if max_allowed_edits(length, max_edits, min_length)
    }
    lines = sorted(
        (line for line in distinct_lines if len(line) in fuzzy_lengths), key=len
    )
    hashes, own_flags, probe_counts = [], [], []
    for run_start, run_stop in iter_run_bounds(np.array([len(line) for line in lines])):
        probes = list(
            generate_segment_probes(len(lines[run_start]), max_edits, min_length)
        )
        hashes += [
            xxh3_64_digest(line[start:stop], seed)
            for line in lines[run_start:run_stop]
            for seed, start, stop, _ in probes
        ]
        own_flags += [is_own for *_, is_own in probes] * (run_stop - run_start)
        probe_counts += [len(probes)] * (run_stop - run_start)

    segments = np.frombuffer(b"".join(hashes), "<i8") % (n_shards << 32 - _FLAG_BITS)
    members = np.repeat(_compute_line_hashes(lines)[0], probe_counts)
    order = np.lexsort((members, segments))
    segments, members = segments[order], members[order]
    is_duplicate = ~is_run_start(segments)
    flags = (
        np.array(own_flags, bool)[order] * _OWN
        | (is_duplicate | np.roll(is_duplicate, -1)) * _SHARED
    )
    entries = segments << _FLAG_BITS | flags
    shards = entries >> 32
    routes = np.where(is_duplicate, np.bitwise_xor.reduce(members) % n_shards, shards)

    order = np.argsort(is_duplicate, kind="stable")
    entries, members = entries[order].astype(np.uint32), members[order]
    shards, routes = shards[order], routes[order]
    batch_bounds = list(iter_run_bounds(routes * n_shards + shards))
    return {
        "route": [routes[start] for start, _ in batch_bounds],
        "shard": [shards[start] for start, _ in batch_bounds],
        "entries": [entries[start:stop].tobytes() for start, stop in batch_bounds],
        "members": [members[start:stop].tobytes() for start, stop in batch_bounds],
    }


def _match_segments(parcels: pa.Table) -> Columns:
    """Return the index entries for segments that one line owns and another line also contains."""
    entries, batch_sizes = unpack_arrays(parcels["entries"], np.uint32)
    entries = np.repeat(parcels["shard"].to_numpy() << 32, batch_sizes) | entries
    order = np.argsort(entries)
    entries = entries[order]
    members = unpack_arrays(parcels["members"], np.int64)[0][order]
    segments = entries >> _FLAG_BITS
    run_starts = np.flatnonzero(is_run_start(segments))
    flags = np.bitwise_or.reduceat(entries, run_starts)
    has_multiple_lines = np.minimum.reduceat(
        members, run_starts
    ) != np.maximum.reduceat(members, run_starts)
    is_match = (flags & _SHARED > 0) | has_multiple_lines & (flags & _OWN > 0)
    mask = np.repeat(is_match, np.diff(np.r_[run_starts, len(entries)]))
    return {
        "bucket": segments[mask],
        "member": members[mask],
        "own": entries[mask] & _OWN > 0,
    }


def _fetch_lines(chunk: pa.RecordBatch) -> Columns:
    requests = chunk["requests"].flatten()
    row_indices = np.repeat(np.arange(len(chunk)), chunk["requests"].value_lengths())
    lines_by_row = [_split_and_strip_lines(text) for text in chunk["text"].to_pylist()]
    line_nos = requests.field("line_no").to_numpy()
    return {
        **{name: chunk[name].take(row_indices) for name in _ROW_KEY},
        **{field.name: requests.field(field.name) for field in requests.type},
        "line": [
            lines_by_row[row_idx][line_no]
            for row_idx, line_no in zip(row_indices, line_nos)
        ],
    }


def _compare_tile(rows: list[dict], max_edits: int, min_length: int) -> Iterator[dict]:
    """Yield the lines in a tile that are near duplicates of an earlier line."""
    rows.sort(key=itemgetter(*_LINE_KEY))
    segment_index = SecondarySegmentIndex(
        [row["line"] for row in rows], max_edits, min_length
    )
    is_earlier = np.zeros(len(rows), bool)
    for i in range(1, len(rows)):
        is_earlier[i - 1] = True
        if segment_index.has_near(i, among=is_earlier):
            yield rows[i]
