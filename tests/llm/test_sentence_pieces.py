"""Test encoding and decoding against the sentencepiece library."""

import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellmart.llm import sentence_pieces
from cellmart.llm.queries import TOKENIZER_FILE
from cellmart.llm.sentence_pieces import Tokenizer, decode, encode, parse_model
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows_of

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
PIECE_IDS = st.integers(0, REFERENCE_TOKENIZER.vocab_size() - 1)
SPACES = st.integers(1, 40).map(lambda count: " " * count)

thorough_settings = settings(
    max_examples=300, deadline=None, suppress_health_check=[HealthCheck.too_slow]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(parse_model(MODEL_PATH.read_bytes()))


@thorough_settings
@given(
    st.lists(
        st.lists(
            PIECE_IDS.map(REFERENCE_TOKENIZER.id_to_piece) | SPACES | st.text()
        ).map("".join)
    )
)
def test_encode_matches_reference_tokenizer(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        REFERENCE_TOKENIZER.encode(text, add_eos=True) for text in texts
    ]


@thorough_settings
@given(st.lists(st.lists(PIECE_IDS | st.integers(0, 262))))
def test_decode_matches_reference_tokenizer(tokenizer, id_sequences):
    texts = tokenizer.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert texts == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_sequences
    ]


def test_full_caches_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CACHED_WORDS", 8)
    monkeypatch.setattr(sentence_pieces, "CACHED_PAIRS", 8)
    texts = [generate_text(n, 200) for n in range(5)]
    ids = Tokenizer(parse_model(MODEL_PATH.read_bytes())).encode(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts, add_eos=True)


def test_encodes_and_decodes_dataframe_of_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "<s></s><unk><0x41> ▁mark", " " * 5000]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    df = documents(spark, rows).withColumn("ids", F.lit(0))
    expected_ids = [
        REFERENCE_TOKENIZER.encode(text or "", add_eos=True) for _, text in rows
    ]
    expected = [
        (row[0], token_ids, REFERENCE_TOKENIZER.decode(token_ids))
        for row, token_ids in zip(rows, expected_ids, strict=True)
    ]
    assert rows_of(encode(df, str(MODEL_PATH), decoded=True)) == expected


def test_decodes_stored_ids(spark):
    rows = [(1, REFERENCE_TOKENIZER.encode("Two words")), (2, None), (3, [None, 2])]
    df = create_small_dataframe(spark, "doc_id long, ids array<long>", rows)
    assert rows_of(decode(df, str(MODEL_PATH))) == [(1, "Two words"), (2, ""), (3, "")]


def test_rejects_model_with_unsupported_normalisation():
    model = parse_model(MODEL_PATH.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalisation"):
        parse_model(model.SerializeToString())


def test_texts_without_spaces_are_not_retained_in_memory(tokenizer):
    texts = ["日本語の文章。" * 300 + str(n) for n in range(50)]
    expected = [REFERENCE_TOKENIZER.encode(text, add_eos=True) for text in texts]
    column = pa.array(texts)
    tracemalloc.start()
    matches_expected = tokenizer.encode(column).to_pylist() == expected
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches_expected and retained_bytes < column.nbytes / 4
