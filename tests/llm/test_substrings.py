"""Tests for duplicate passage removal against a brute-force lookup of all word windows."""

import random

import numpy as np
import pytest

from railclock.llm import substrings
from railclock.llm.substrings import estimate_counts, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.rows import collect_records, values


def make_corpus_with_shared_passages():
    rng = random.Random(8)
    passages = [random_sentence(rng, count) for count in (60, 14, 13, 12, 5)]
    texts = [passages[0]] * 60 + ["la " * 50, "la\n" * 20, *EDGE_CASE_TEXTS]
    for _ in range(120):
        segments = [
            rng.choice([*passages, *[random_sentence(rng, 9)] * 6])
            for _ in range(rng.randrange(5))
        ]
        texts.append(rng.choice([" ", "\n", " \t"]).join(segments))
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def assert_matches_brute_force(result_df, docs, window):
    expected = brute_force.find_duplicate_passages(docs, window)
    rows = collect_records(result_df)
    assert len(rows) == len(docs)
    for row in rows:
        words, removed = brute_force.words(docs[row["doc_id"]]), expected[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert {
            i for span in row["removed"] for i in range(span["start"], span["stop"])
        } == removed
        assert row["kept_text"] == " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 10**6), (4, 10**6), (13, 5000)]
)
def test_removed_words_match_brute_force(sliced_spark, window, block_bytes):
    docs = make_corpus_with_shared_passages()
    result_df = remove_repeated_passages(
        documents(sliced_spark, docs), window, block_bytes
    )
    assert_matches_brute_force(result_df, docs, window)


def test_sketch_false_positives_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_SKETCH_ROWS", 0)
    docs = make_corpus_with_shared_passages()
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, docs)), docs, 13
    )


def test_sketch_never_undercounts_and_has_low_false_positive_rate():
    hashes = np.random.default_rng(1).integers(2**32, size=200_000, dtype=np.uint32)
    hashes = np.r_[hashes, hashes[:5000], np.full(70_000, 7, np.uint32)]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = estimate_counts(hashes)
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.015


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (2, "a b d"),
        (3, "A b c"),
        (None, "x A b"),
        (None, "x A"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window=2
    )
    assert values(result_df, "doc_id", "kept_text") == [
        *rows[:3],
        (3, "A"),
        (None, "x"),
        (None, "x A"),
    ]


def test_handles_long_texts_and_inputs_without_windows(spark):
    long_text = random_sentence(random.Random(2), 100_000)
    docs = documents(spark, {1: long_text, 2: f"{long_text} end"})
    result_df = remove_repeated_passages(docs, block_bytes=10**5)
    assert values(result_df, "doc_id", "kept_text") == [(1, long_text), (2, "end")]
    assert values(remove_repeated_passages(documents(spark, {1: None}))) == [
        (1, 0, 0, [], "")
    ]
    assert remove_repeated_passages(documents(spark, {})).isEmpty()
