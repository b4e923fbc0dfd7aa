"""Vectorized word tokenization and shingle (word n-gram) hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest


def generate_hash_multipliers(seed: str, count: int) -> np.ndarray:
    """Generate 64-bit multipliers that are deterministic across machines and NumPy versions."""
    return np.array(
        [xxh3_64_intdigest(f"{seed} {i}") | 1 for i in range(count)], np.uint64
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as a flat array of words and a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.values)
        )

    def run_hashes(self, shingle_size: int, lanes: int = 1) -> np.ndarray:
        """Return one or two independent 64-bit hashes of the shingle starting at each word.

        A shingle spans ``shingle_size`` words and is truncated at the end of its text. Each
        distinct word is hashed once, and a shingle's hash is the sum of its word hashes, each
        weighted by a position-specific multiplier.
        """
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, vocabulary)), "<u8"
        ).reshape(-1, 2)
        end_offsets = np.cumsum(self.counts)
        shingle_hashes = np.zeros((lanes, len(encoded)), np.uint64)
        for lane, lane_hashes in enumerate(shingle_hashes):
            word_hashes = digests[encoded.indices.to_numpy(), lane]
            for position, multiplier in enumerate(
                generate_hash_multipliers(f"lane {lane}", shingle_size)
            ):
                terms = word_hashes[position:] * multiplier
                lane_hashes[: len(terms)] += terms
                # Zero out this word: at later positions, only shingles from earlier texts reach it.
                word_hashes[
                    (end_offsets - self.counts + position)[self.counts > position]
                ] = 0
        return shingle_hashes
