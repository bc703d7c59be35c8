"""Test BPE encoding against tiktoken and verify the encode/decode round trip."""

import base64
import hashlib
import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    load_test_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder
from wardline.llm import bpe, queries

VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(VOCABULARY_PATH)


@pytest.fixture(scope="module")
def expected_ids():
    with open(VOCABULARY_PATH, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_tiktoken_on_sample_corpus(spark, expected_ids):
    expected = [
        (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(row["text"]))
        for row in load_test_table("documents")
        for ids in [expected_ids(row["text"])]
    ]
    assert_rows_equal(queries.token_digests(spark, data_folder("sf0.01")), expected)


def test_tokenizes_edge_case_rows(spark, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> it's  \n\n 1234567", prose(1, 60_000)]
    rows = [*enumerate(texts), *enumerate(texts[:4]), (None, "no id")]
    result = queries.with_token_ids(with_conflicting_columns(create_df(spark, rows)))
    expected = [
        (doc_id, expected_ids(text), sha256(text or "")) for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "ids", "decoded_sha256"), expected)
    assert queries.with_token_ids(create_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.text() | st.text("a=.- \n0'sé\x1c\x85", max_size=200), max_size=6))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids = bpe.encode_texts(vocabulary, pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert bpe.decode_ids(vocabulary.tokens, ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_every_token_encodes_to_its_own_id(vocabulary):
    ids, _ = bpe.BpeMerger(vocabulary, vocabulary.tokens).run()
    assert ids.tolist() == list(range(len(vocabulary.tokens)))


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary.from_ranks({b"a": 0})
