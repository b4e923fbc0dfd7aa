"""Tests for Order MinHash: parity with a reference and sensitivity to order and repetition."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railclock.llm.expressions import characters, count_below
from railclock.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.rows import only, collect_records, table, values


def expected_kmer_hashes(text, k, tuple_size, slots):
    """Return the hashes of each slot's lowest-ranked occurrence-indexed k-mers, in text order."""
    words = brute_force.words(text)
    occurrences = Counter()
    hashes = []
    for i in range(max(len(words) - k + 1, bool(words))):
        hash_value = 42
        for word in words[i : i + k]:
            hash_value = xxh64_intdigest(word.encode(), hash_value)
        hash_value = kmer = hash_value % 2**63 >> 26 << 26
        if occurrences[kmer]:
            hash_value = xxh64_intdigest(struct.pack("<q", kmer), 42)
            hash_value = xxh64_intdigest(
                struct.pack("<i", occurrences[kmer]), hash_value
            )
        occurrences[kmer] += 1
        hashes.append(hash_value % 2**63 >> 26)

    def select_min_hashes(offset):
        ranked = sorted(range(len(hashes)), key=lambda i: (hashes[i] - offset) % 2**37)
        return [hashes[i] for i in sorted(ranked[:tuple_size])]

    return [select_min_hashes(2**37 // slots * slot) for slot in range(slots)]


def compute_similarities(spark, original, variants, **options):
    rows = [(i, original, variant) for i, variant in enumerate(variants)]
    pairs_df = table(spark, "n int, a string, b string", rows)
    similarity = signature_similarity(
        order_minhash("a", **options), order_minhash("b", **options)
    )
    return [
        value for _, value in values(pairs_df.select("n", similarity.alias("alike")))
    ]


@pytest.mark.parametrize(("k", "tuple_size"), [(1, 1), (2, 2), (3, 4)])
def test_signatures_match_brute_force(spark, k, tuple_size):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=count)) for count in (2, 3, 5, 40, 700)]
    rows = [
        (text, expected_kmer_hashes(text, k, tuple_size, 16))
        for text in (*texts, *EDGE_CASE_TEXTS)
    ]
    comparison_df = spark.createDataFrame(
        rows, "text string, chosen array<array<long>>"
    ).select(
        order_minhash("text", k, tuple_size, slots=16).alias("found"),
        F.transform("chosen", lambda kmers: F.hash(kmers)).alias("expected"),
    )
    assert all(
        row["found"] == row["expected"] for row in collect_records(comparison_df)
    )


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(2)
    words = random_words(rng, 2000)
    other_words = random_words(rng, 2000)
    variants = [
        " ".join(apply_random_edits(rng, words, count, other_words))
        for count in (0, 40, 200, 800)
    ]
    similarities = compute_similarities(
        spark, " ".join(words), [*variants, " ".join(other_words)], slots=256
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{i}" for i in range(3000)]
    variants = [
        " ".join(variant)
        for variant in (words[::-1], words[1500:] + words[:1500], words * 2)
    ]
    reverse, swapped, doubled = compute_similarities(
        spark, " ".join(words), variants, k=1, slots=512
    )
    assert reverse == 0
    assert swapped == pytest.approx(0.5, abs=0.1)
    assert doubled == pytest.approx(0.25, abs=0.1)


def test_suffix_of_long_repetitive_text_affects_similarity(spark):
    (similarity,) = compute_similarities(
        spark, "la " * 200_000, ["la " * 100_000 + "do " * 100_000]
    )
    assert 0 < similarity < 0.3


def test_character_tokens_handle_text_without_spaces(spark):
    text = "".join(chr(0x4E00 + code) for code in range(500))
    assert compute_similarities(spark, text, [text[1:]]) == [0]
    assert compute_similarities(spark, text, [text[1:]], tokens=characters)[0] > 0.9


def test_edge_cases_have_valid_signatures_without_python_udf_or_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one")])
    )
    signatures_df = docs_df.select(
        "doc_id", signature_to_hex(order_minhash("text")).alias("fingerprint")
    )
    null, empty, blank, single_word, *others, duplicate = (
        signature for _, signature in values(signatures_df)
    )
    assert null == empty == blank != single_word == duplicate
    assert {
        len(bytes.fromhex(signature)) for signature in (null, single_word, *others)
    } == {64 * 4}
    assert not {"Python", "Exchange"} & set(get_physical_plan(signatures_df).split())
    assert documents(spark, {}).select(order_minhash("text")).isEmpty()


def test_binary_search_counts_smaller_elements(spark):
    arrays_df = spark.range(20).selectExpr(
        "slice(sequence(0, 40, 2), 1, int(id)) AS even"
    )
    cases_df = arrays_df.selectExpr("even", "explode(sequence(-1, 41)) AS bound")
    expected = F.expr("size(filter(even, x -> x < bound))")
    mismatch_count = F.count_if(
        count_below(F.col("even"), F.col("bound")) != expected
    ).alias("wrong")
    assert only(cases_df.agg(mismatch_count)) == {"wrong": 0}
