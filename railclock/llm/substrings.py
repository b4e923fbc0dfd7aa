"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows are unique, so shuffling a digest and an id for each one is wasteful. Instead,
documents are hash-partitioned into blocks once, and each block is read in three passes:

1. Sketch the block's windows. The merged count-min sketch scales with the corpus and is sharded,
   so it is never broadcast: each shard reports which of a block's windows are candidate
   duplicates. A sketch only overestimates, so there are no false negatives.
2. Shuffle the 128-bit digests of the candidates only, and group them to find exact duplicates.
3. Remove the windows confirmed to occur in an earlier document.

A block emits each distinct window once, however many of its documents contain it. The windows it
sends to a shard are packed into one row (a "parcel"), and the response is a bitmap with one bit
per window in that row.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.llm.expressions import MAX_ID
from railclock.llm.shingles import TokenizedTexts, generate_hash_multipliers
from railclock.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    iter_run_bounds,
    is_run_start,
    unpack_arrays,
)

# These settings give a false positive rate of about 1% for unique windows.
_SKETCH_ROWS = 3
_COUNTERS_PER_WINDOW = 4

_FLAGS_SCHEMA = "block int, shard int, start int, bits binary"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, stop: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a smaller ``doc_id``.

    Each input row yields ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word index ranges,
    and ``kept_text``: the remaining words, joined by single spaces. Duplicates are detected on the
    original input, before any removal.

    A task holds about ``block_bytes`` of text and needs roughly 20x that in memory. On a large
    corpus, set it as high as memory allows, since the packed shuffle rows grow with its square.

    A null text has no words, and a text shorter than the window loses none. Duplicates within a
    document, or between rows with the same id, are kept. Null ids sort last. Other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_bytes, n_rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    n_blocks = max(
        math.ceil(((n_bytes or 0) + 8 * n_rows) / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks).cast("int")
    )

    sketch_fn = partial(_sketch_block, window=window, n_shards=n_blocks)
    sketches = map_groups(
        blocks, "block", sketch_fn, "block int, shard int, start int, slots binary"
    )
    candidate_flags = map_groups(sketches, "shard", _merge_sketches, _FLAGS_SCHEMA)

    describe_fn = partial(_describe_candidates, window=window)
    candidate_schema = f"{_FLAGS_SCHEMA}, digests binary, first_ids binary"
    candidates = map_cogroups(
        blocks, candidate_flags, "block", describe_fn, candidate_schema
    )
    duplicate_flags = map_groups(candidates, "shard", _verify_candidates, _FLAGS_SCHEMA)
    return map_cogroups(
        blocks,
        duplicate_flags,
        "block",
        partial(_remove_flagged_windows, window=window),
        _CLEANED_SCHEMA,
    )


def estimate_counts(slots: np.ndarray) -> np.ndarray:
    """Estimate the count of each 32-bit item with a count-min sketch; never underestimates."""
    bits = (len(slots) * _COUNTERS_PER_WINDOW).bit_length()
    estimates = np.full(len(slots), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in generate_hash_multipliers("sketch row", _SKETCH_ROWS):
        columns = ((slots * multiplier) >> np.uint64(64 - bits)).view(np.int64)
        counters = np.zeros(2**bits, np.uint32)
        np.add.at(counters, columns, np.uint32(1))
        np.minimum(estimates, counters[columns], out=estimates)
    return estimates


class _BlockWindows:
    """The distinct windows of a block, sorted by digest so they are independent of row order."""

    def __init__(self, block: pa.Table, window: int):
        self.words = TokenizedTexts.of(block["text"].combine_chunks())
        starts = np.flatnonzero(self.words.words_left() >= window)
        high, low = self.words.run_hashes(window, lanes=2)
        self._starts = starts[np.argsort(high[starts])]
        high, low = high[self._starts], low[self._starts]
        self._is_new = is_run_start(high, low)
        if self._is_new.sum() != is_run_start(high).sum():
            order = np.lexsort((low, high))
            self._starts = self._starts[order]
            high = high[order]
            low = low[order]
            self._is_new = is_run_start(high, low)
        self.high, self.low = high[self._is_new], low[self._is_new]
        doc_ids = block["doc_id"].fill_null(MAX_ID).to_numpy()
        self._ids = np.repeat(doc_ids, self.words.counts)[self._starts]
        self.first_ids = np.minimum.reduceat(self._ids, np.flatnonzero(self._is_new))

    def repeated_starts(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that also occur in an earlier document.

        ``is_duplicate`` flags matches in other blocks; matches within this block are found here.
        """
        window_idx = np.cumsum(self._is_new) - 1
        return self._starts[
            is_duplicate[window_idx] | (self.first_ids[window_idx] < self._ids)
        ]


def _sketch_block(block: pa.Table, window: int, n_shards: int) -> Columns:
    """Build a block's sparse sketch: one 4-byte hash per window determines all its counters."""
    high = _BlockWindows(block, window).high
    shards = ((high >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    slots = high.astype(np.uint32)
    shard_bounds = list(iter_run_bounds(shards))
    return {
        "block": [block["block"][0].as_py()] * len(shard_bounds),
        "shard": [int(shards[start]) for start, _ in shard_bounds],
        "start": [start for start, _ in shard_bounds],
        "slots": [slots[start:stop].tobytes() for start, stop in shard_bounds],
    }


def _merge_sketches(parcels: pa.Table) -> Columns:
    slots, sizes = unpack_arrays(parcels["slots"], np.uint32)
    return _pack_flags(
        parcels, np.split(estimate_counts(slots) > 1, np.cumsum(sizes)[:-1])
    )


def _describe_candidates(block: pa.Table, suspected: pa.Table, window: int) -> Columns:
    windows = _BlockWindows(block, window)
    columns = defaultdict(list, suspected.to_pydict())
    for start, bits in zip(columns["start"], columns["bits"]):
        candidate_idx = start + np.flatnonzero(_unpack_flags(bits))
        columns["digests"].append(
            np.c_[windows.high[candidate_idx], windows.low[candidate_idx]].tobytes()
        )
        columns["first_ids"].append(windows.first_ids[candidate_idx].tobytes())
    return columns


def _verify_candidates(parcels: pa.Table) -> Columns:
    high, low = unpack_arrays(parcels["digests"], np.uint64)[0].reshape(-1, 2).T
    doc_ids, sizes = unpack_arrays(parcels["first_ids"], np.int64)
    order = np.lexsort((low, high))
    is_group_start = is_run_start(high[order], low[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(doc_ids), bool)
    is_duplicate[order] = min_doc_ids[np.cumsum(is_group_start) - 1] < doc_ids[order]

    masks = [_unpack_flags(bits) for bits in parcels["bits"].to_pylist()]
    for mask, confirmed in zip(masks, np.split(is_duplicate, np.cumsum(sizes)[:-1])):
        mask[np.flatnonzero(mask)] = confirmed
    return _pack_flags(parcels, masks)


def _remove_flagged_windows(block: pa.Table, answers: pa.Table, window: int) -> Columns:
    windows = _BlockWindows(block, window)
    is_duplicate = np.zeros(len(windows.high), bool)
    for start, bits in zip(answers["start"].to_pylist(), answers["bits"].to_pylist()):
        is_duplicate[start + np.flatnonzero(_unpack_flags(bits))] = True

    words = windows.words
    starts = windows.repeated_starts(is_duplicate)
    removed = np.zeros(len(words.values), bool)
    for offset in range(window):
        removed[starts + offset] = True
    doc_offsets = np.r_[0, np.cumsum(words.counts)]
    kept_offsets = np.r_[0, np.cumsum(~removed)][doc_offsets]
    kept_words = pa.ListArray.from_arrays(kept_offsets, words.values.filter(~removed))
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "removed": _to_removed_ranges(removed, doc_offsets),
        "kept_text": pc.binary_join(kept_words, pa.scalar(" ", words.values.type)),
    }


def _to_removed_ranges(removed: np.ndarray, doc_offsets: np.ndarray) -> pa.ListArray:
    """Convert the removal mask to word index ranges, relative to the start of each document."""
    positions = np.flatnonzero(removed)
    doc_idx = np.searchsorted(doc_offsets, positions, side="right") - 1
    run_starts = np.flatnonzero(
        is_run_start(doc_idx, positions - np.arange(len(positions)))
    )
    start = positions[run_starts] - doc_offsets[doc_idx[run_starts]]
    stop = start + np.diff(np.r_[run_starts, len(positions)])
    ranges = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx[run_starts], np.arange(len(doc_offsets))), ranges
    )


def _pack_flags(parcels: pa.Table, flags: list[np.ndarray]) -> Columns:
    """Pack each row's per-window flags into a bitmap, dropping rows with no flag set."""
    flagged_rows = [i for i, mask in enumerate(flags) if mask.any()]
    indices = pa.array(flagged_rows, pa.int32())
    key_columns = {
        name: parcels[name].take(indices) for name in ("block", "shard", "start")
    }
    return key_columns | {
        "bits": [np.packbits(flags[i]).tobytes() for i in flagged_rows]
    }


def _unpack_flags(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool)
