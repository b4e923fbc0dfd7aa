"""Order MinHash: document fingerprints that are sensitive to reordering and repetition.

Plain MinHash treats a text as a set, so it cannot distinguish it from a shuffled or repeated copy.
Order MinHash (Marçais et al., 2019) tags each k-mer with its occurrence number, selects the few
tagged k-mers that rank lowest under a random permutation, and hashes them in text order.
The smaller the edit distance between two texts, the more likely they are to match on a slot.

Everything here is a native column expression, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName
from railclock.llm.expressions import count_below, let, words

# A k-mer is packed into one non-negative long so that it sorts by hash (high bits), then position.
_POSITION_BITS = 26
_HASH_BITS = 63 - _POSITION_BITS
_POSITION_MASK = 2**_POSITION_BITS - 1
_HASH_MASK = 2**63 - 1 - _POSITION_MASK


def order_minhash(
    text: ColumnOrName,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    tokens: Callable[[ColumnOrName], Column] = words,
) -> Column:
    """Compute a text's signature: ``slots`` integers, each a hash of ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive tokens; pass ``characters`` for scripts without spaces. All slots
    share one hash ring and each reads it from a different offset, so a text is sorted twice rather
    than hashed once per slot.

    Equal texts have equal signatures. A text with fewer than ``k`` tokens is a single k-mer. Null,
    empty and blank texts share one signature, which is dissimilar to all others.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be at least 1")

    def build_signature(ring: Column) -> Column:
        starts = F.lit([(2**63 // slots) * slot for slot in range(slots)]).cast(
            "array<long>"
        )
        return F.transform(starts, lambda start: _hash_slot(ring, start, tuple_size))

    kmers = let(tokens(text), lambda token_array: _sorted_kmers(token_array, k))
    return let(let(kmers, _rehash_repeated_kmers), build_signature)


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching slots, from 0 to 1, or null if either signature is null."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(left)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Format a signature as a string with eight lowercase hex digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.substring(F.lpad(F.hex(slot), 16, "0"), 9, 8)
    )
    return F.lower(F.array_join(digits, ""))


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_HASH_MASK).bitwiseOR(
        position.bitwiseAND(_POSITION_MASK)
    )


def _sorted_kmers(tokens: Column, k: int) -> Column:
    def build_kmer(first: Column, index: Column) -> Column:
        return _pack_kmer(
            F.xxhash64(first, *(F.get(tokens, index + i) for i in range(1, k))), index
        )

    first_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - (k - 1), F.lit(1)))
    return F.sort_array(F.transform(first_tokens, build_kmer))


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash the second and later occurrences of each k-mer with their occurrence number."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = index - count_below(kmers, kmer_hash)
        is_repeat = F.get(kmers, index - 1) >= kmer_hash
        return F.when(
            is_repeat, _pack_kmer(F.xxhash64(kmer_hash, occurrence), kmer)
        ).otherwise(kmer)

    return F.sort_array(F.transform(kmers, rehash_if_repeated))


def _hash_slot(ring: Column, start: Column, tuple_size: int) -> Column:
    """Take the first ``tuple_size`` k-mers on the ring from ``start`` and hash them in text order."""

    def to_position_key(kmer: Column) -> Column:
        position = F.shiftleft(kmer.bitwiseAND(_POSITION_MASK), _HASH_BITS)
        return position.bitwiseOR(F.shiftright(kmer, _POSITION_BITS))

    successors = F.slice(ring, count_below(ring, start) + 1, tuple_size)
    wrapped = F.concat(successors, F.slice(ring, 1, tuple_size))
    selected = F.slice(wrapped, 1, F.least(F.size(ring), F.lit(tuple_size)))
    in_text_order = F.sort_array(F.transform(selected, to_position_key))
    return F.hash(
        F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(2**_HASH_BITS - 1))
    )
