"""Candidate generation and verification for strings within a small edit distance."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np

# String lengths are bucketed by segment width, in steps of this many characters.
_WIDTH_STEP = 4

_NGRAM_SIZE = 3
_CHARACTER_CLASSES = 32
_CANDIDATE_BATCH_SIZE = 512


def min_indexable_length(max_edits: int) -> int:
    """Return the minimum length at which a string can be split into ``max_edits + 1`` segments."""
    return _WIDTH_STEP * (max_edits + 1)


def max_allowed_edits(
    length: int, max_edits: int, min_length: int | None = None
) -> int:
    """Return the edit distance threshold between a string and one that is at least as long.

    The threshold is ``max_edits`` for lengths of at least ``min_length``, which defaults to
    ``min_indexable_length(max_edits)``. Below that it decreases in even steps, since a few edits
    can turn a very short string into any other.
    """
    n_segments = (
        length * (max_edits + 1) // (min_length or min_indexable_length(max_edits))
    )
    return max(min(n_segments - 1, max_edits), 0)


def generate_segment_probes(
    length: int, max_edits: int, min_length: int | None = None
) -> Iterator[tuple[int, int, int, bool]]:
    """Generate the substrings to look up as ``(segment_index, start, stop, is_own_segment)``.

    A string is split into ``max_allowed_edits + 1`` segments, so any string within the threshold
    contains one of them unchanged (Li et al., Pass-Join, 2011). Moreover, some unchanged segment
    ``i`` has at most ``i`` edits before it and the rest after it, which limits the positions to
    probe. The longer string probes for the segments of the shorter. Similar lengths share a segment
    width, and the last segment is aligned to the end, so most probes cover several lengths at once.
    Narrow segments produce many false positives, so widths are not rounded down for short strings.
    """
    probes = {}
    for length_diff in range(min(max_edits, length - _WIDTH_STEP) + 1):
        indexed_length = length - length_diff
        threshold = max_allowed_edits(indexed_length, max_edits, min_length)
        if length_diff > threshold:
            break
        width = indexed_length // (threshold + 1)
        if width > 2 * _WIDTH_STEP:
            width -= width % _WIDTH_STEP
        for segment_index in range(threshold + 1):
            segment_start = (
                segment_index * width
                if segment_index < threshold
                else indexed_length - width
            )
            edits_after = threshold - segment_index
            min_shift = length_diff - edits_after
            max_shift = length_diff + edits_after
            for shift in range(
                max(-segment_index, min_shift), min(segment_index, max_shift) + 1
            ):
                start = segment_start + shift
                probes.setdefault(
                    (segment_index, start, start + width), length_diff == shift == 0
                )
    return ((*probe, is_own_segment) for probe, is_own_segment in probes.items())


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). Each column of the band fits
    in one small integer, so runtime is linear in the length. Exits early once the limit is exceeded.
    """
    shorter, longer = sorted((left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix((shorter, longer)))
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]

    band_mask = (1 << 2 * max_edits + 1) - 1
    final_diagonal = 1 << max_edits + distance
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    # Per character: the column where it last entered the band, and its match bitmask at that column.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if next_char := longer[column + max_edits : column + max_edits + 1]:
            last_column, mask = char_masks.get(next_char, (column, 0))
            char_masks[next_char] = (
                column,
                mask >> column - last_column | 1 << 2 * max_edits,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(shorter[column], (column, 0))
        matches = mask >> column - last_column
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > max_edits:
            return False
        horz_pos = vert_neg | ~(diag_zero | vert_pos)
        horz_neg = diag_zero & vert_pos
        vert_pos = (horz_neg | ~(diag_zero >> 1 | horz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horz_pos
    return True


class SecondarySegmentIndex:
    """Secondary n-gram index over strings that already share a segment.

    Any ``max_edits + 1`` disjoint substrings can serve as a string's segments. Among many lines
    generated from one template, the rarest trigrams come from the variable fields.
    """

    def __init__(
        self, strings: Sequence[str], max_edits: int, min_length: int | None = None
    ):
        self._strings = strings
        self._limits = [
            max_allowed_edits(len(string), max_edits, min_length) for string in strings
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        self._starts = np.cumsum([0, *map(len, strings)])
        string_ids = np.repeat(np.arange(len(strings)), np.diff(self._starts))
        bins = string_ids * _CHARACTER_CLASSES + code_points % _CHARACTER_CLASSES
        counts = np.bincount(bins, minlength=len(strings) * _CHARACTER_CLASSES)
        self._counts = counts.astype(np.int32).reshape(len(strings), -1)

        ngram_hashes = (
            sum(np.roll(code_points, -i) * 1021**i for i in range(_NGRAM_SIZE)) % 2**31
        )
        self._keys = (
            ngram_hashes << 32 | np.arange(len(code_points)) - self._starts[string_ids]
        )
        order = np.argsort(self._keys)
        self._sorted_keys = self._keys[order]
        self._owners = string_ids[order]

    def has_near(self, index: int, among: np.ndarray) -> bool:
        """Return whether the string at ``index`` has a non-identical match in the mask ``among``."""
        threshold = self._limits[index]
        keys = self._keys[
            self._starts[index] : self._starts[index + 1]
            - _NGRAM_SIZE
            + 1 : _NGRAM_SIZE
        ]
        starts, stops = self._sorted_keys.searchsorted(
            [keys - threshold, keys + threshold + 1]
        )
        for segment in np.argsort(stops - starts)[: threshold + 1]:
            for start in range(starts[segment], stops[segment], _CANDIDATE_BATCH_SIZE):
                candidates = self._owners[
                    start : min(start + _CANDIDATE_BATCH_SIZE, stops[segment])
                ]
                if any(
                    self._near(index, i)
                    for i in self._alike(index, candidates[among[candidates]])
                ):
                    return True
        return False

    def _near(self, index: int, other_index: int) -> bool:
        """Return whether two strings differ but are within the shorter one's edit threshold."""
        query = self._strings[index]
        candidate = self._strings[other_index]
        threshold = min(self._limits[index], self._limits[other_index])
        return query != candidate and is_within_edit_distance(
            query, candidate, threshold
        )

    def _alike(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by character histogram, since one edit changes at most two counts."""
        if not len(candidates):
            return candidates
        l1_distances = np.abs(self._counts[candidates] - self._counts[index]).sum(
            axis=1
        )
        return candidates[l1_distances <= 2 * self._limits[index]]
