"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from railclock.llm import queries
from railclock.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_ids,
    encode_texts,
    reencode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.rows import collect_records, values

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TEXT_STRATEGY = st.text(
    "aaet the'sll 01.!-\n\r\t\x1c\x85\u00a0éß中文\U0001f686", max_size=60
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_token_ids_match_tiktoken(tokenizer, expected_ids, texts):
    expected = [expected_ids(text) for text in texts]
    assert [tokenizer.encode(text).tolist() for text in texts] == expected
    assert (
        tokenizer.encode_all(pa.array(["sliced off", *texts])[1:]).to_pylist()
        == expected
    )


def test_whitespace_splitting_matches_tiktoken(tokenizer, expected_ids):
    codes = [*range(0x100), 0x1680, 0x180E, *range(0x2000, 0x2060), 0x3000, 0xFEFF]
    texts = [f"a  {chr(code)}{chr(code)} b{chr(code)}\n {chr(code)}" for code in codes]
    assert tokenizer.encode_all(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_last_token_table_encodes_every_prefix_incrementally(tokenizer, expected_ids):
    for piece in ("internationalisationssssssss", "a" * 40, "." * 70):
        table = []
        for end in range(1, len(piece) + 1):
            table = tokenizer.last_tokens(piece[:end].encode(), known=table)
            assert tokenizer.read_back(table) == expected_ids(piece[:end])
        assert table == tokenizer.last_tokens(piece.encode())


@settings(max_examples=400, deadline=None)
@given(head=TEXT_STRATEGY, old=TEXT_STRATEGY, new=TEXT_STRATEGY, tail=TEXT_STRATEGY)
def test_incremental_reencode_matches_full_encode(tokenizer, head, old, new, tail):
    before = head + old + tail
    after = head + new + tail
    ids = tokenizer.reencode(tokenizer.encode(before), before.encode(), after.encode())
    assert ids.tolist() == tokenizer.encode(after).tolist()


def test_reencode_only_encodes_words_around_edit(tokenizer, monkeypatch):
    before, after = (
        f"{'far ' * 500}{word}{' away' * 500}" for word in ("colour", "color")
    )
    ids = tokenizer.encode(before)
    original_encode = tokenizer.encode
    calls = []
    monkeypatch.setattr(
        tokenizer, "encode", lambda text: calls.append(text) or original_encode(text)
    )
    tokenizer.reencode(ids, before.encode(), after.encode())
    assert calls == [" color"]


def test_rejects_vocab_with_missing_bytes_or_unreachable_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
    with pytest.raises(ValueError, match="abc"):
        Tokenizer(BYTE_VOCAB | {b"abc": 256})


def test_edge_cases_round_trip_without_shuffle(spark, tokenizer, expected_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>"]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    decoded_df = decode_ids(encoded_df, tokenizer)
    assert [tuple(row.values()) for row in collect_records(decoded_df)] == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert decode_ids(
        encode_texts(documents(spark, {}), tokenizer), tokenizer
    ).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[195], [], None, [97, None], [256], [-1], [300, 999]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded_df = decode_ids(encoded_df, Tokenizer(BYTE_VOCAB | {b"ab": 300})).orderBy(
        "doc_id"
    )
    assert [row["decoded"] for row in collect_records(decoded_df)] == [
        b"\xc3",
        b"",
        *[None] * 5,
    ]


def test_reencodes_edited_rows_regardless_of_previous_ids(
    spark, tokenizer, expected_ids
):
    previous_ids = [
        expected_ids("the old text ends"),
        None,
        [],
        [10**6],
        expected_ids("gone"),
    ]
    texts = ["the new text ends here"] * 4 + [None]
    schema = "doc_id long, token_ids array<int>, text string"
    edited_df = spark.createDataFrame(list(zip(range(5), previous_ids, texts)), schema)
    actual = values(reencode_texts(edited_df, tokenizer))
    assert actual == [
        (doc_id, expected_ids(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_sample_corpus_round_trip(spark, sample_dir, sample_texts, expected_ids):
    rows = collect_records(queries.token_round_trip(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row["doc_id"]]
        ids = expected_ids(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()
