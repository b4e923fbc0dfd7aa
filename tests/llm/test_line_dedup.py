"""Tests for edit-distance line deduplication against a brute-force pairwise reference."""

import random
import string
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railclock.llm import line_dedup, queries
from railclock.llm.edit_distance import (
    SecondarySegmentIndex,
    generate_segment_probes,
    min_indexable_length,
    is_within_edit_distance,
)
from railclock.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    get_physical_plan,
    random_sentence,
    with_conflicting_columns,
)
from tests.rows import collect_records, values

BASE_LINE = "this made-up line is long enough to be matched loosely"


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        brute_force.levenshtein(left, right) <= limit
    )


@pytest.mark.parametrize("limit", range(5))
def test_strings_within_edit_limit_share_a_segment(limit):
    rng = random.Random(limit)
    for _ in range(2000):
        original = "".join(
            rng.choices(
                "abcdefgh", k=min_indexable_length(limit) + rng.randint(limit, 50)
            )
        )
        shorter, longer = sorted(
            [original, "".join(apply_random_edits(rng, original, limit, "xyz"))],
            key=len,
        )
        probes = generate_segment_probes(len(shorter), limit)
        indexed_segments = {
            (n, shorter[start:end])
            for n, start, end, is_indexed in probes
            if is_indexed
        }
        assert len(indexed_segments) == limit + 1
        assert indexed_segments & {
            (n, longer[start:end])
            for n, start, end, _ in generate_segment_probes(len(longer), limit)
        }
        assert is_within_edit_distance(shorter, longer, limit)


def test_secondary_index_avoids_all_pairs_comparison_of_templated_lines(monkeypatch):
    rng, compared = random.Random(1), []
    names = ("".join(rng.choices(string.ascii_lowercase, k=15)) for _ in range(5000))
    lines = [f"This made-up comment was posted by {name} a while ago" for name in names]
    index = SecondarySegmentIndex(
        [*lines, lines[7].replace("ago", "ago?!")], max_edits=3
    )
    original_alike = index._alike
    monkeypatch.setattr(
        index,
        "_alike",
        lambda i, candidates: compared.extend(candidates)
        or original_alike(i, candidates),
    )
    assert [i for i in range(5001) if index.has_near(i, np.arange(5001) < i)] == [5000]
    assert len(compared) < 5 * len(lines)


def make_skewed_corpus():
    """Mix templated lines with variants of a few base lines, one accounting for about a third."""
    rng = random.Random(7)
    bases = [random_sentence(rng, 8)[:length] for length in (20, 31, 33, 40, 47, 48)]

    def make_line():
        kind = rng.randrange(3)
        if kind == 0:
            return "made up for this test by " + "".join(rng.choices("ab", k=12))
        base = bases[3] if kind == 1 else rng.choice(bases)
        return rng.choice(["", " "]) + "".join(
            apply_random_edits(rng, base, rng.randrange(6), "xé\U0001f686")
        )

    return {
        doc_id: "\n".join(make_line() for _ in range(3))
        for doc_id in rng.sample(range(999), 70)
    }


def test_removed_lines_match_brute_force(spark):
    docs = make_skewed_corpus()
    result_df = remove_repeated_lines(
        documents(spark, docs), max_edits=2, min_length=12
    )
    assert dict(
        values(result_df, "doc_id", "removed")
    ) == brute_force.find_duplicate_lines(docs, 2, 12)


def test_tiled_buckets_and_salted_joins_match_brute_force(large_spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_CHARACTERS", 450)
    docs = make_skewed_corpus()
    result_df = remove_repeated_lines(documents(large_spark, docs).repartition(9))
    assert dict(
        values(result_df, "doc_id", "removed")
    ) == brute_force.find_duplicate_lines(docs, 3, 16)


def test_edit_limit_scales_with_shorter_line_length(spark):
    # Synthetic data: each document has a line of one unique letter and a copy with "!" appended.
    limits = {7: 0, 8: 1, 11: 1, 12: 2, 15: 2, 16: 3, 31: 3, 32: 3}
    docs, expected = {}, {}
    for (length, limit), extra_edits, order in product(limits.items(), (0, 1), (1, -1)):
        line = chr(0x100 + len(docs)) * length
        expected[len(docs)] = [] if extra_edits else [1]
        docs[len(docs)] = "\n".join([line, line + "!" * (limit + extra_edits)][::order])
    result_df = remove_repeated_lines(documents(spark, docs))
    assert dict(values(result_df, "doc_id", "removed")) == expected
    deduped_texts = dict(
        values(drop_repeated_lines(documents(spark, docs)), "doc_id", "text")
    )
    assert deduped_texts == {
        i: text.split("\n")[0] if expected[i] else text for i, text in docs.items()
    }


def test_short_lines_match_brute_force(spark):
    # Synthetic lines with up to four random edits each.
    rng = random.Random(3)
    bases = [random_sentence(rng, 20)[:length] for length in range(3, 36)]
    lines = [
        "".join(apply_random_edits(rng, base, rng.randrange(5), "xé"))
        for base in bases * 8
    ]
    docs = dict(enumerate(lines))
    result_df = remove_repeated_lines(documents(spark, docs).repartition(5))
    assert dict(
        values(result_df, "doc_id", "removed")
    ) == brute_force.find_duplicate_lines(docs, 3, 16)


def test_handles_edge_case_rows(spark):
    long_line = random_sentence(random.Random(1), 30_000)
    rows = [
        (1, f"{BASE_LINE}\n\nshort\n\n{BASE_LINE}"),
        (2, f"  {BASE_LINE}abc\r\nshirt\nshort\n"),
        (3, f"wxyz{BASE_LINE}"),
        (4, None),
        (5, ""),
        (6, "twice"),
        (6, "twice"),
        (7, long_line),
        (8, f"<{long_line}>"),
        (None, "shirt\nno id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert values(remove_repeated_lines(docs_df)) == [
        (1, 5, 1, [4], f"{BASE_LINE}\n\nshort\n"),
        (2, 4, 2, [0, 2], "shirt\n"),
        (3, 1, 0, [], f"wxyz{BASE_LINE}"),
        (4, 0, 0, [], None),
        (5, 1, 0, [], ""),
        (6, 1, 0, [], "twice"),
        (6, 1, 0, [], "twice"),
        (7, 1, 0, [], long_line),
        (8, 1, 1, [0], ""),
        (None, 2, 1, [0], "no id"),
    ]
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id") == [1, 2, 3, 4, 5, 6, 6, 7, None]
    assert set(values(deduped_df, "removed", "rank", "`a.b`")) == {("mine",) * 3}


def test_handles_empty_input_and_rejects_too_small_min_length(spark):
    assert remove_repeated_lines(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_lines(documents(spark, {}), max_edits=9)


def test_deduplicates_sample_corpus_and_reuses_shuffle(
    sliced_spark, sample_dir, sample_texts
):
    deduped_df = queries.deduplicated_lines(sliced_spark, sample_dir)
    rows = collect_records(deduped_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    output_lines = [
        line.strip() for row in rows for line in row["text"].split("\n") if line.strip()
    ]
    input_lines = {
        line.strip() for text in sample_texts.values() for line in text.split("\n")
    } - {""}
    assert len(output_lines) == len(set(output_lines))
    for removed_line in input_lines - set(output_lines):
        assert any(
            is_within_edit_distance(removed_line, line, 3)
            for line in input_lines - {removed_line}
        )
    assert "ReusedExchange [rank" in get_physical_plan(deduped_df)
