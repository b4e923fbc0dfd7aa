"""Tests for the per-class language models and held-out accuracy. Toxic terms are synthetic."""

import pickle
import random
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railclock.llm import queries
from railclock.llm.toxicity import (
    TermIndex,
    TrainingLimits,
    toxicity_score,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.rows import collect_records, table, values

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_words(random.Random(1), 400)


def make_labelled_text(rng, kind):
    """Return (text, label). Kind 0 has a random-suffix insult, kind 1 a toxic bigram of common words."""
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, 401)], k=rng.randint(30, 200)
    )
    toxic_phrases = {
        0: ["Zorg" + "".join(rng.choices("klmnop", k=5)) + "!"],
        1: ["you turnip"],
    }
    for phrase in ["turnip soup", "thank you all", *toxic_phrases.get(kind, [])] * (
        1 + len(words) // 50
    ):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words), int(kind in toxic_phrases)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(2)
    return {doc_id: make_labelled_text(rng, doc_id % 10) for doc_id in range(1200)}


def train_model(spark, examples, limits=TrainingLimits()):
    docs = documents(spark, {doc_id: text for doc_id, (text, _) in examples.items()})
    labels = [
        (doc_id, toxic) for doc_id, (_, toxic) in examples.items() if doc_id < 900
    ]
    edge_case_labels = [(None, 1), (901, None), (902, 7), (5000, 1), labels[0]]
    return train_toxicity(
        with_conflicting_columns(docs).selectExpr("*", "1 AS toxic"),
        with_conflicting_columns(
            table(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
        limits,
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_model(spark, examples)


def score_texts(spark, model, texts):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        score
        for _, score in values(docs.select("doc_id", toxicity_score(spark, model)))
    ]


def held_out_accuracy(spark, model, examples):
    texts, labels = zip(*(examples[doc_id] for doc_id in range(900, 1200)))
    return np.mean((np.array(score_texts(spark, model, texts)) >= 0.3) == labels)


def test_detects_unseen_insult_variants_and_toxic_phrases(spark, model, examples):
    assert held_out_accuracy(spark, model, examples) > 0.98


def test_next_word_probabilities_are_positive_and_sum_to_one_per_class(model):
    n_words = len(model.classes.vocabulary.shares)
    for prev_word_id in range(n_words):
        probabilities = model.classes.probabilities(
            np.full(n_words, prev_word_id), np.arange(n_words)
        )
        assert (probabilities > 0).all()
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_training_limits_bound_model_size(spark, examples):
    small_model = train_model(
        spark, examples, TrainingLimits(documents=500, words=600, pairs=200)
    )
    assert (
        len(small_model.classes.vocabulary.ids) <= 600
        and len(small_model.classes.pairs) == 200
    )
    assert held_out_accuracy(spark, small_model, examples) > 0.95


def test_default_limits_keep_all_shared_words_and_bigrams(spark):
    letters = [chr(0x4E00 + offset) for offset in range(550)]
    words = [first + second for first in letters for second in letters]
    text = " ".join(words + words[::-1])
    docs = documents(spark, {1: text, 2: text})
    classes = train_toxicity(
        docs, table(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    ).classes
    assert (len(classes.vocabulary.ids), len(classes.pairs)) == (
        len(words),
        2 * len(words),
    )


def test_deserialized_vocabulary_has_low_memory_overhead(spark):
    words = [f"w{number:05d}" for number in range(20_000)]
    docs = documents(spark, dict.fromkeys((1, 2), " ".join(words)))
    ids = train_toxicity(
        docs, table(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    ).classes.vocabulary.ids
    serialized = pickle.dumps(ids)
    tracemalloc.start()
    deserialized = pickle.loads(serialized)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(deserialized) == len(words) and peak_bytes < 30 * len(words)


def test_training_avoids_allocating_python_objects_per_word_and_stem(spark):
    words = [f"{number:05d}word" for number in range(40_000)]
    docs = documents(spark, dict.fromkeys((1, 2), " ".join(words)))
    labels = table(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    tracemalloc.start()
    ids = train_toxicity(docs, labels).classes.vocabulary.ids
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(ids) == len(words) and peak_bytes < 800 * len(words)


def test_term_lookup_falls_back_to_longest_known_stem():
    term_index = TermIndex(pa.array(["zor-", "zorgé-", "zorgée"]), np.array([0, 1]))
    words = pa.array(["zo", "zorgées", "zorgée", "zorg", "zor", "other"])
    assert term_index.find(words).tolist() == [1, 3, 4, 2, 2, 1]


def test_scores_edge_case_texts_and_detects_toxicity_at_end_of_long_text(
    spark, model, examples
):
    clean_text = f"{examples[5][0]} " * 500
    texts = [*EDGE_CASE_TEXTS, clean_text, clean_text + "you turnip " * 3000]
    *edge_case_scores, clean_score, toxic_score = score_texts(spark, model, texts)
    assert edge_case_scores[:3] == [0, 0, 0]
    assert (
        all(0 <= score < 0.3 for score in (*edge_case_scores, clean_score))
        and 0.3 <= toxic_score <= 1
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 0), (2, 1)], 0), ([(1, 0), (1, 1)], 1)],
)
def test_score_is_constant_without_training_words_from_both_classes(
    spark, labels, score
):
    docs = documents(
        spark, [(1, "some words"), (1, "some words"), (2, None), (None, "no id")]
    )
    model = train_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert score_texts(spark, model, ["some words", "others"]) == [score, score]


def test_scores_sample_corpus_without_leaking_held_out_labels(
    spark, sample_dir, tmp_path
):
    large_sample_dir = Path(sample_dir).with_name("sf0.1")
    labels = pq.read_table(large_sample_dir / "labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    # Deliberately flip every held-out label, so any leakage into training would hurt accuracy.
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(large_sample_dir / "documents.parquet")

    results = {
        row["doc_id"]: row
        for row in collect_records(queries.toxicity_scores(spark, str(tmp_path)))
    }
    assert all(
        results[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in labels
    )
    for toxic, min_recall in ((1, 0.88), (0, 0.99)):
        predictions = [
            results[n]["predicted"]
            for n, row in held_out.items()
            if row["toxic"] == toxic
        ]
        assert predictions.count(toxic) / len(predictions) > min_recall
