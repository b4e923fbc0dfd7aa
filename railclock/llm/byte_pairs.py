"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes. Each prefix of a piece therefore has exactly one valid last token: the one that ends
there and does not merge with the preceding last token. The DP table of last tokens is built byte by
byte, stays valid when bytes are appended, and yields the encoding of any prefix by backtracking.
"""

import base64
import math
import os
from array import array
from collections.abc import Mapping, Sequence
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.llm.expressions import text_or_empty
from railclock.llm.tasks import map_chunks, broadcast_with_code

# Pre-tokenization pattern of the 50k vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"

# Larger batches have a lower fraction of distinct words, so deduplication saves more work.
_BATCH_BYTES = 8 * 2**20

# Per-worker cache limits: the number of pieces, and the length of a piece in characters.
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 48

# UTF-8 leading bytes, excluding any that can start a whitespace character.
_IS_NON_WHITESPACE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class Tokenizer:
    """Byte-level BPE tokenizer in which each token's id is also its merge rank.

    ``pattern`` must start a new piece at any space followed by a non-whitespace character, as the
    standard patterns do.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens = self.token_bytes().fill_null(b"").to_pylist()
        self._lengths = [len(token) for token in tokens]
        self._halves = [
            self._last_merge(token) if len(token) > 1 else None for token in tokens
        ]
        self._merged = {pair: rank for rank, pair in enumerate(self._halves) if pair}
        self._remembered: dict[str, bytes] = {}
        self._latest: tuple[bytes, list[int]] = b"", []

    @classmethod
    def from_file(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        with open(path, "rb") as vocab_file:
            entries = (line.split() for line in vocab_file if line.strip())
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def token_bytes(self) -> pa.Array:
        """Return each token's bytes indexed by id, with null for ids missing from the vocabulary."""
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of ``piece``, extending the prefix table ``known``."""
        table = list(known)
        get_rank = self._ranks.get
        is_valid_pair = self._stay_apart
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = get_rank(piece[start:end])
                if token is not None and (
                    not start or is_valid_pair(table[start - 1], token)
                ):
                    break
            table.append(token)
        return table

    def read_back(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a table of last tokens to recover the token ids."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Encode a text into token ids, treating special tokens as ordinary text."""
        return np.frombuffer(self._packed_ids(text), np.intc)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts into token ids.

        Words are deduplicated and encoded in sorted order, so each one reuses the DP table for the
        prefix it shares with the previous word.
        """
        words, word_offsets = _split_before_spaces(texts)
        dict_array = words.dictionary_encode()
        order = pc.sort_indices(dict_array.dictionary).to_numpy()
        unique_words = dict_array.dictionary.take(order).to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self._packed_ids, unique_words)), pa.large_binary())
        offsets, ids = _get_offsets_and_bytes(
            packed.take(np.argsort(order)).take(dict_array.indices)
        )
        return pa.ListArray.from_arrays(offsets[word_offsets] // 4, ids.view(np.intc))

    def reencode(self, old_ids: np.ndarray, old: bytes, new: bytes) -> np.ndarray:
        """Encode ``new``, reusing the ids of ``old`` outside the words around the change."""
        prefix_length = _common_prefix_length(old, new)
        suffix_length = _common_prefix_length(
            old[prefix_length:][::-1], new[prefix_length:][::-1]
        )
        left_boundary = regex.search(rb"(?r) [!-~]", new, endpos=prefix_length)
        right_boundary = regex.search(rb" [!-~]", new, pos=len(new) - suffix_length)
        start = left_boundary.start() if left_boundary else 0
        stop = right_boundary.start() if right_boundary else len(new)
        token_ends = np.cumsum([self._lengths[token] for token in old_ids.tolist()])
        head, tail = np.searchsorted(
            token_ends, [start, stop + len(old) - len(new)], side="right"
        )
        changed_ids = self.encode(new[start:stop].decode())
        return np.concatenate([old_ids[:head], changed_ids, old_ids[tail:]])

    def _packed_ids(self, text: str) -> bytes:
        get_cached = self._remembered.get
        pieces = self._pattern.findall(text)
        return b"".join([get_cached(piece) or self._learn(piece) for piece in pieces])

    def _learn(self, piece: str) -> bytes:
        piece_bytes, (prev_bytes, table) = piece.encode(), self._latest
        prefix_length = min(len(prev_bytes), _MAX_CACHED_PIECE_LENGTH)
        while not piece_bytes.startswith(prev_bytes[:prefix_length]):
            prefix_length -= 1
        table = self.last_tokens(piece_bytes, known=table[:prefix_length])
        packed, self._latest = array("i", self.read_back(table)).tobytes(), (
            piece_bytes,
            table,
        )
        if len(self._remembered) >= _MAX_CACHED_PIECES:
            self._remembered = dict(
                islice(self._remembered.items(), _MAX_CACHED_PIECES // 2)
            )
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._remembered[piece] = packed
        return packed

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge across two tokens' boundary precedes the merges that build them.

        Merges at the boundary are undone in reverse order. On equal ranks, BPE merges the left first.
        """
        merge_pairs = self._halves
        next_merge_rank = math.inf
        while self._merged.get((left, right), math.inf) >= next_merge_rank:
            if merge_pairs[left] and (left > right or not merge_pairs[right]):
                next_merge_rank, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                next_merge_rank = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the pair of token ids left after applying all lower-rank merges to ``token``."""
        ranks = self._ranks
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if min(pair_ranks) > ranks[token]:
                raise ValueError(
                    f"Merges of lower rank do not lead to the token {token!r}"
                )
            index = pair_ranks.index(min(pair_ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return ranks[parts[0]], ranks[parts[1]]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize every row, including duplicates, into ``doc_id`` and ``token_ids`` without a shuffle.

    Null and empty texts yield no ids, a null ``doc_id`` stays null, and other columns are ignored.
    Runtime is linear in text length, even if the text is a single piece.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "token_ids": tokenizer_bc.value.encode_all(batch["text"]),
        }

    input_df = docs.select("doc_id", text_or_empty("text").alias("text"))
    return map_chunks(input_df, encode_batch, _ENCODED_SCHEMA, n_bytes=_BATCH_BYTES)


def reencode_texts(edited_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode_texts`` incrementally on rows that have the ``token_ids`` of a previous version.

    Only the words from the first change to the last are re-encoded, so the cost of an append depends
    on the appended text. Rows whose previous ids are null or unknown are encoded in full.
    """
    tokenizer_bc = broadcast_with_code(
        edited_df.sparkSession, (tokenizer, tokenizer.token_bytes())
    )

    def reencode_batch(batch: pa.RecordBatch) -> dict:
        encoder, vocab = tokenizer_bc.value
        old_texts = _decode(batch["token_ids"], vocab).to_pylist()
        ids = [
            (
                encoder.reencode(old_ids.values.to_numpy(), old, new.encode())
                if old
                else encoder.encode(new)
            )
            for old_ids, old, new in zip(
                batch["token_ids"], old_texts, batch["text"].to_pylist()
            )
        ]
        return {"doc_id": batch["doc_id"], "token_ids": ids}

    input_df = edited_df.select(
        "doc_id", "token_ids", text_or_empty("text").alias("text")
    )
    return map_chunks(input_df, reencode_batch, _ENCODED_SCHEMA)


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode every row's token ids, returning ``doc_id``, ``token_ids`` and ``decoded``.

    ``decoded`` is binary because a token sequence may end in the middle of a character. It is null
    if the array is null or contains a null or unknown id. Other columns are ignored.
    """
    vocab_bc = broadcast_with_code(encoded_df.sparkSession, tokenizer.token_bytes())

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids = batch["token_ids"]
        return {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "decoded": _decode(ids, vocab_bc.value),
        }

    input_df = encoded_df.select("doc_id", F.col("token_ids").cast("array<int>"))
    return map_chunks(
        input_df,
        decode_batch,
        f"{_ENCODED_SCHEMA}, decoded binary",
        sized_by="token_ids",
    )


def _get_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the concatenated bytes of a string array."""
    _, offsets, data = pa.concat_arrays([strings.cast(pa.large_binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, each with its leading space, and the index of each text's first word."""
    offsets, data = _get_offsets_and_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE_BYTE[data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, bounds.searchsorted(offsets)


def _decode(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size
