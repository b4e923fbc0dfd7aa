"""Tests for source mixing: target sizes, epoch caps and weighted sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railclock.llm import queries
from railclock.llm.mixing import (
    MixConfig,
    count_copies,
    round_robin_weights,
    letter_ratio,
    mix_sources,
    weights_by_name,
)
from tests.llm import brute_force
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.rows import collect_records, table, values

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_corpus(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark,
        DOCS_SCHEMA,
        [(n, name, "w " * size) for n, (name, size) in enumerate(doc_specs)],
    )


def group_by_source(counts_df):
    groups = defaultdict(list)
    for row in collect_records(counts_df):
        groups[row["source"]].append(row)
    return groups


def assert_near_targets(groups):
    for rows in groups.values():
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        epochs = rows[0]["target"] // rows[0]["source_size"]
        assert {row["copies"] for row in rows if row["size"]} <= {
            epochs,
            min(epochs + 1, 3),
        }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(
        spark, {"B": [1] * 10, "a": [2] * 35, "é": [4] * 130, None: [1] * 400}
    )
    groups = group_by_source(
        count_copies(docs, MixConfig(round_robin_weights([5, 2, 1])))
    )
    targets = {source: rows[0]["target"] for source, rows in groups.items()}
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )
    assert_near_targets(groups)


def test_excludes_unlisted_sources_and_can_cap_all_listed_sources(spark):
    docs = make_corpus(spark, {"kept": [3, 4], None: [5], "unlisted": [100]})
    counts_df = count_copies(
        docs, MixConfig(weights_by_name({"kept": 1, None: 9}), max_epochs=2)
    )
    assert values(counts_df, "doc_id", "target", "copies") == [
        (0, 14, 2),
        (1, 14, 2),
        (2, 10, 2),
        (3, 0, 0),
    ]


def test_quality_weighting_matches_sampling_without_replacement(spark):
    quality = F.when(F.col("doc_id") % 2 == 0, 2000.0).otherwise(1000.0)
    config = MixConfig(round_robin_weights([1]), size_share=0.625, quality=quality)
    counts_df = count_copies(make_corpus(spark, {"one": [1] * 8000}), config)
    sample_counts = Counter(
        doc_id % 2 for doc_id in values(counts_df.filter("copies = 1"), "doc_id")
    )
    # When 1/2 of the low-weight documents are sampled, 1 - (1/2)^2 of the double-weight ones are.
    assert sample_counts.total() == 5000
    assert (sample_counts[0], sample_counts[1]) == pytest.approx((3000, 2000), abs=100)


def test_mix_depends_on_seed_but_not_on_partitioning_or_join_strategy(spark, request):
    rng = random.Random(1)
    sizes = {
        f"site {n}": [rng.randint(1, 30) for _ in range(10 if n else 900)]
        for n in range(99)
    }
    config = MixConfig(round_robin_weights([5, 2, 1]))
    counts_df = count_copies(make_corpus(spark, sizes), config)
    assert_near_targets(group_by_source(counts_df))
    other_seed_df = count_copies(
        make_corpus(spark, sizes), MixConfig(config.weighing, seed=1)
    )
    assert values(other_seed_df) != values(counts_df)

    large_spark = request.getfixturevalue("large_spark")
    mixed_df = mix_sources(make_corpus(large_spark, sizes).repartition(5), config)
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        dict(values(counts_df, "doc_id", "copies"))
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "s", None), (2, "s", " "), (3, "empty", ""), (None, "s", "no id")]
    rows += [(4, "s", "twice"), (4, "s", "twice"), (5, "s", "### " * 200_000)]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    quality = F.when(F.col("doc_id") == 4, float("nan")).when(
        F.col("doc_id") == 5, -letter_ratio()
    )
    mixed_df = mix_sources(
        docs, MixConfig(round_robin_weights([1]), size_share=2, quality=quality)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert values(mixed_df, "doc_id") == [4, 4, 4, 4, 5, 5, None, None]
    assert set(values(mixed_df, "copies", "key", "row")) == {("mine",) * 3}
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Exchange hash" not in get_physical_plan(mixed_df)
    assert count_copies(
        table(spark, DOCS_SCHEMA, []), queries.build_training_mix_config()
    ).isEmpty()


def test_sample_corpus_matches_reference_sizes_and_targets(
    spark, sample_dir, sample_texts
):
    groups = group_by_source(queries.source_mix(spark, sample_dir))
    assert_near_targets(groups)
    sizes = {row["doc_id"]: row["size"] for rows in groups.values() for row in rows}
    assert sizes == {
        doc_id: len(brute_force.words(text)) for doc_id, text in sample_texts.items()
    }

    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(groups))}
    caps = {
        source: 3 * sum(row["size"] for row in rows) for source, rows in groups.items()
    }
    targets = dict.fromkeys(groups, 0)
    excess = sum(sizes.values())
    while excess > 1e-9:
        uncapped_weights = {
            name: weights[name] for name in groups if targets[name] < caps[name]
        }
        for name, weight in uncapped_weights.items():
            share = excess * weight / sum(uncapped_weights.values())
            targets[name] = min(targets[name] + share, caps[name])
        excess = sum(sizes.values()) - sum(targets.values())
    assert {name: rows[0]["target"] for name, rows in groups.items()} == pytest.approx(
        targets
    )
