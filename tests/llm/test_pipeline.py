"""End-to-end tests for the corpus pipeline stages. All documents and toxic terms are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq

import corpus_pipeline
from railclock.llm.queries import load_multilingual_tokenizer, read_corpus_table
from railclock.sources.scratch import materialize
from tests.llm.corpus import random_sentence, with_conflicting_columns
from tests.rows import make_arrow_table, collect_records

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def write_corpus(data_dir, docs, labels):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(4)
    texts = {
        n: random_sentence(rng, 60) + " zorg" * (3 if n % 5 == 0 else 0)
        for n in range(200)
    }
    footer = "a footer that many of these made-up pages carry, in the year 202"
    texts |= {
        201: f"own words\n{footer}3",
        202: f"other words\n{footer}4",
        203: texts[1],
    }
    texts |= {
        204: texts[2].replace("a", "A").replace(" ", "\n", 1) + " more",
        206: None,
        207: "",
    }
    docs = [(n, text, None, (None, "a", "b")[n % 3], 0) for n, text in texts.items()]
    docs += [docs[3], (None, random_sentence(rng, 20_000), None, "long", None)]
    data_dir = write_corpus(tmp_path, docs, [(n, int(n % 5 == 0)) for n in range(150)])

    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs[name] = collect_records(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert set(texts) - set(id_counts["toxicity"]) == set(range(0, 200, 5))
    assert id_counts["toxicity"] - id_counts["line_dedup"] == {203: 1}
    cleaned = {row["doc_id"]: row for row in stage_outputs["line_dedup"]}
    assert (cleaned[202]["text"], cleaned[202]["n_chars"]) == ("other words", 11)
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {204: 1}
    assert set(id_counts["mixing"]) <= set(id_counts["near_dedup"]) - {206, 207}
    assert (id_counts["mixing"][1], id_counts["mixing"][3]) == (3, 6)
    assert id_counts["tokenization"] == id_counts["mixing"]
    tokenizer = load_multilingual_tokenizer()
    for row in stage_outputs["tokenization"]:
        text = cleaned[row["doc_id"]]["text"]
        assert row["token_ids"] == tokenizer.encode(text).tolist()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_encoding_and_decoding_run_in_separate_tasks(spark, tmp_path, capsys):
    data_dir = write_corpus(tmp_path, [(1, "words", None, None, 5)], [])
    original_conf = spark.conf.getAll
    corpus_pipeline.tokenize(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert spark.conf.getAll == original_conf


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert tokens.isEmpty()
