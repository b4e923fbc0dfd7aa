"""Near-duplicate document detection using MinHash LSH.

Each document's set of word shingles gets a MinHash signature from many universal hash functions.
Sets whose signatures match on an entire band become candidates. Candidate pairs are filtered on
their full signatures and then verified on the shingle sets, so there are no false positives.

Identical sets are deduplicated first. Within each candidate group, all members are then compared
with a single anchor, which resolves a large cluster of near duplicates in linear time. Only members
left outside the group's largest connected component are compared with all the others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from railclock.llm.components import connected_components
from railclock.llm.groups import (
    join_groups,
    assign_tiles,
    find_shared_buckets,
    materialize_compacted,
)
from railclock.llm.shingles import TokenizedTexts, generate_hash_multipliers
from railclock.llm.tasks import Columns, map_chunks, map_small_groups, is_run_start
from railclock.operators.joins import broadcast_if_small
from railclock.sources.scratch import materialize

_SIGNATURE_SCHEMA = (
    "doc_id long, member long, n_shingles long, digest binary, signature binary"
)

# Maximum shingles per side of a tile, and the overhead in shingles added for each document.
_TILE_SHINGLES = 1_000_000
_SHINGLES_PER_DOCUMENT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``. Banding and the signature filter each have a false negative rate of
    at most ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_size) < 1:
            raise ValueError("shingle_words and band_size must be at least 1")
        if self.n_hashes > 1000:
            raise ValueError("So low a threshold needs a smaller band_size")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    def least_agreement(self) -> int:
        """Return how many MinHash values must match before a pair's shingle sets are compared."""
        n, p = self.n_hashes, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= self.miss_rate for prob in binomial_cdf)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its smallest document id, and that document is kept.
    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the
    shingle size forms a single shingle. Null texts and texts without words are never linked.

    Rows with the same id are versions of one document and belong to the same component. Rows with a
    null id are never linked and are kept with a null component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumn("member", F.xxhash64("doc_id", "text"))
    signatures_df = materialize(
        map_chunks(
            texts,
            partial(_compute_chunk_signatures, similarity=similarity),
            _SIGNATURE_SCHEMA,
        ),
        "sets",
    )

    valid_df = signatures_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    identical_df = _find_identical_sets(valid_df)
    duplicate_keys_df = broadcast_if_small(identical_df.select("doc_id", "member"))
    edges_df = _link_similar_sets(
        valid_df.join(duplicate_keys_df, ["doc_id", "member"], "left_anti"),
        texts,
        similarity,
    )
    roots_df = connected_components(
        edges_df.union(identical_df.select("doc_id", "first_id"))
    )

    component_id = F.coalesce("root", "doc_id")
    return _with_roots(signatures_df, roots_df).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicate_ids_df = (
        find_near_duplicates(docs, similarity)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    lookup_df = broadcast_if_small(materialize_compacted(duplicate_ids_df, "dropped"))
    return rows.join(lookup_df, "doc_id", "left_anti").select("row.*")


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    (hashes,) = tokenized.run_hashes(shingle_size)
    offsets = np.cumsum(tokenized.counts) - tokenized.counts
    n_shingles = np.maximum(tokenized.counts - shingle_size + 1, tokenized.counts > 0)
    sorted_shingles = (
        np.sort(hashes[offset : offset + n]) for offset, n in zip(offsets, n_shingles)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], n_hashes: int
) -> np.ndarray:
    """Return MinHash signatures with one byte per multiply-add hash; empty sets get all zeros."""
    sizes = np.array([len(s) for s in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    offsets = (np.cumsum(sizes) - sizes)[non_empty]
    shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    multipliers, increments = (
        generate_hash_multipliers("minhash", 2 * n_hashes)
        .astype(np.uint32)
        .reshape(2, -1)
    )
    min_hashes = np.zeros((n_hashes, len(shingle_sets)), np.uint32)
    hashed = np.empty_like(shingles)
    for row, multiplier, increment in zip(min_hashes, multipliers, increments):
        np.multiply(shingles, multiplier, out=hashed)
        hashed += increment
        row[non_empty] = np.minimum.reduceat(hashed, offsets)
    # The high bits of a minimum are mostly zero, so mix all its bits into the output byte.
    return ((min_hashes * multipliers[:, None]) >> np.uint32(24)).astype(np.uint8).T


def _compute_chunk_signatures(
    chunk: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    shingle_sets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "member": chunk["member"],
        "n_shingles": [len(s) for s in shingle_sets],
        "digest": [xxh3_128_digest(s.tobytes()) for s in shingle_sets],
        "signature": [
            row.tobytes()
            for row in compute_minhash_signatures(shingle_sets, similarity.n_hashes)
        ],
    }


def _find_identical_sets(signatures_df: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller id; ``first_id`` is the smallest."""
    digests_df = signatures_df.select("doc_id", "member", "digest")
    digest_counts_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    repeated_df = materialize_compacted(
        digest_counts_df.filter("n_rows > 1"), "repeated"
    )
    duplicates_df = join_groups(digests_df, repeated_df, "digest", "doc_id").filter(
        "doc_id != first_id"
    )
    return materialize_compacted(
        duplicates_df.select("doc_id", "member", "first_id"), "copies"
    )


def _link_similar_sets(
    signatures_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges between distinct shingle sets to connect all similar ones."""
    band_size = F.lit(similarity.band_size)
    band_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(similarity.n_bands - 1)),
        lambda band: F.xxhash64(
            band, F.col("signature").substr(band * band_size + 1, band_size)
        ),
    )
    buckets_df = signatures_df.select("member", F.explode(band_hashes).alias("bucket"))
    groups_df = materialize_compacted(
        find_shared_buckets(buckets_df).distinct(), "groups"
    )

    candidates_df = signatures_df.join(
        broadcast_if_small(groups_df.select("member")), "member", "left_semi"
    )
    candidates_df = materialize_compacted(
        candidates_df.select("doc_id", "member", "n_shingles").distinct(), "wanted"
    )
    weight = (F.col("n_shingles") + _SHINGLES_PER_DOCUMENT).alias("weight")
    members = groups_df.join(candidates_df, "member").select(
        "group", "member", "doc_id", weight
    )
    members = materialize_compacted(members, "members")

    def fetch_candidate_column(df: DataFrame, column: str) -> DataFrame:
        matched_df = df.join(
            broadcast_if_small(candidates_df), ["doc_id", "member"], "left_semi"
        )
        return matched_df.groupBy("doc_id", "member").agg(F.min(column).alias(column))

    payloads = fetch_candidate_column(texts, "text").join(
        fetch_candidate_column(signatures_df, "signature"), ["doc_id", "member"]
    )
    link_fn = partial(
        _link_candidates,
        payloads=materialize(payloads, "candidates"),
        similarity=similarity,
    )
    roots_df = connected_components(
        link_fn(members.withColumn("anchor", F.expr("member = group")))
    )
    return roots_df.union(link_fn(_mark_unmerged_as_anchors(members, roots_df)))


def _mark_unmerged_as_anchors(members: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return groups that may have more edges; members outside the largest component are anchors."""
    labeled_df = _with_roots(members, roots_df).withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    component_sizes = labeled_df.groupBy("group", "root").count().groupBy("group")
    group_stats_df = component_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("n_components"),
        F.sum("count").alias("n_rows"),
    )
    unresolved_df = materialize_compacted(
        group_stats_df.filter("n_components > 1 AND n_rows > 2"), "unsettled"
    )
    joined_df = join_groups(labeled_df, unresolved_df, "group", "member")
    is_anchor = F.expr("root != largest AS anchor")
    return materialize_compacted(
        joined_df.select(*members.columns, is_anchor), "outsiders"
    )


def _with_roots(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(roots_df.toDF("doc_id", "root")), "doc_id", "left"
    )


def _link_candidates(
    members: DataFrame, payloads: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles_df = assign_tiles(members, _TILE_SHINGLES).join(
        payloads, ["doc_id", "member"]
    )
    link_fn = partial(
        _link_tile, similarity=similarity, agreement=similarity.least_agreement()
    )
    return map_small_groups(tiles_df, "tile", link_fn, "a long, b long")


def _link_tile(
    rows: list[dict], similarity: SimilarityConfig, agreement: int
) -> Iterator[dict]:
    """Yield a spanning forest of the similarity edges between a tile's anchors and probes.

    The overlap of two sets is bounded by the number of shingles each shares with the rest of the
    tile. This bound cheaply prunes pages that are candidates only because of a common template.
    """
    signatures = np.array([np.frombuffer(row["signature"], np.uint8) for row in rows])
    shingle_sets = compute_shingle_sets(
        pa.array([row["text"] for row in rows]), similarity.shingle_words
    )
    sizes = np.array([len(s) for s in shingle_sets])
    max_overlap = (
        _count_shared_shingles(shingle_sets, sizes) if len(rows) > 2 else sizes
    )
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()
    )
    is_probe = np.array([row["probe"] for row in rows])
    components = np.arange(len(rows))
    for anchor in (i for i, row in enumerate(rows) if row["anchor"]):
        min_overlap = -(
            -numerator * (sizes + sizes[anchor]) // (numerator + denominator)
        )
        can_match = np.minimum(max_overlap, max_overlap[anchor]) >= min_overlap
        probes = np.flatnonzero(
            is_probe & can_match & (components != components[anchor])
        )
        for probe in probes[
            (signatures[probes] == signatures[anchor]).sum(axis=1) >= agreement
        ]:
            if (
                components[probe] != components[anchor]
                and _shared(shingle_sets[anchor], shingle_sets[probe])
                >= min_overlap[probe]
            ):
                components[components == components[probe]] = components[anchor]
                yield {"a": rows[anchor]["doc_id"], "b": rows[probe]["doc_id"]}


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    return np.add.reduceat(
        np.bincount(shingle_ids)[shingle_ids] > 1, np.cumsum(sizes) - sizes
    )


def _shared(one: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
