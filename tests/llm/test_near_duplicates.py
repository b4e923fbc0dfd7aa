"""Tests for MinHash clustering against exact similarity, and for its graph and tiling steps."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from railclock.llm import near_duplicates
from railclock.llm.components import connected_components
from railclock.llm.groups import assign_tiles
from railclock.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.rows import collect_records, table, values


def make_skewed_corpus():
    """Build a large near-threshold cluster, a long edit chain, exact duplicates and unique texts."""
    rng = random.Random(9)
    extra_words, base, chain_words = (
        random_words(rng, count) for count in (300, 100, 100)
    )
    texts = [
        apply_random_edits(rng, base, rng.randrange(7), extra_words) for _ in range(120)
    ]
    texts += [
        chain_words := apply_random_edits(rng, chain_words, 2, extra_words)
        for _ in range(60)
    ]
    texts += [random_words(rng, rng.randrange(1, 60)) for _ in range(40)] * 2
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


def assert_matches_brute_force(spark, shingle_size, threshold):
    docs = make_skewed_corpus()
    config = SimilarityConfig(shingle_size, float(threshold))
    results = collect_records(find_near_duplicates(documents(spark, docs), config))
    groups = {
        row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in results
    }
    assert groups == brute_force.near_duplicates(docs, shingle_size, threshold)
    assert len(results) == len(docs)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in results)


def test_components_match_all_pairs_comparison(spark):
    assert_matches_brute_force(spark, 5, "0.8")


def test_tiling_and_salted_joins_preserve_components(large_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 1400)
    assert_matches_brute_force(large_spark, 3, "0.85")


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("A", 17)),
        (3, make_text("b", 1000)),
        (4, make_text("b", 849)),
    ]
    rows += [
        (5, "É"),
        (6, "é"),
        (7, None),
        (8, None),
        (9, "p q"),
        (9, "r"),
        (10, "r"),
        (10, "r"),
    ]
    rows += [(11, make_text("c", 100_000)), (12, make_text("c", 99_000)), (None, "r")]
    docs = with_conflicting_columns(documents(spark, rows))
    config = SimilarityConfig(1, 0.85)
    results = values(find_near_duplicates(docs, config), "doc_id", "component_id")
    assert [component for _, component in results] == [
        1,
        1,
        *range(3, 9),
        *[9] * 4,
        11,
        11,
        None,
    ]

    deduplicated_df = drop_near_duplicates(docs, config)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [1, *range(3, 9), 9, 9, 11, None]


def test_prunes_templated_page_pairs_without_exact_set_comparison(monkeypatch):
    rng, config = random.Random(6), SimilarityConfig()
    template = random_words(rng, 160)
    texts = [" ".join(template + random_words(rng, 21)) for _ in range(300)]
    signatures = compute_minhash_signatures(
        compute_shingle_sets(pa.array(texts), 5), config.n_hashes
    )
    rows = [
        {
            "doc_id": i,
            "text": text,
            "signature": signatures[i].tobytes(),
            "anchor": 1,
            "probe": True,
        }
        for i, text in enumerate(texts)
    ]
    monkeypatch.setattr(near_duplicates, "_shared", None)
    assert not list(near_duplicates._link_tile(rows, config, config.least_agreement()))


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert find_near_duplicates(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="band_size"):
        SimilarityConfig(threshold=0.3)


def test_minhash_agreement_estimates_jaccard_with_independent_hashes():
    texts = [
        " ".join(f"{n}-{x}" for x in range(start, start + 90))
        for n in range(300)
        for start in (0, 10)
    ]
    signatures = compute_minhash_signatures(
        compute_shingle_sets(pa.array(texts), 1), 200
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 200), rel=0.2)


def test_star_contraction_finds_the_smallest_reachable_node(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(4000, 6000))]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, *edges, (1, None)])
    )
    expected = brute_force.roots(edges)
    assert values(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_are_bounded_and_cover_each_anchor_member_pair_once(large_spark):
    rows = [(1, member, 1, member % 4 == 0) for member in range(400)]
    rows += [(2, 1000, 1, True), (2, 1001, 1, False), (3, 2000, 1, False)]
    members = table(
        large_spark, "group bigint, member bigint, weight int, anchor boolean", rows
    )
    tiles = defaultdict(list)
    for row in collect_records(assign_tiles(members, tile_weight=20)):
        tiles[row["tile"]].append(row)
    pair_counts = Counter(
        (left["member"], right["member"])
        for tile in tiles.values()
        for left in tile
        for right in tile
        if left["anchor"] and right["probe"]
    )
    assert pair_counts == Counter(
        (a[1], b[1]) for a in rows for b in rows if a[3] and a[0] == b[0]
    )
    assert max(map(len, tiles.values())) < 80
