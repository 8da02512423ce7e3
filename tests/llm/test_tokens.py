"""Tests that tokenizing text in segments gives the same output as calling the tokenizer library directly."""

from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm import queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    generate_text,
    stored_rows,
)

SPACES = " \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000\u200b"
FRAGMENTS = [
    *SPACES,
    *"\u0301'sΣéİЖß×1.,中😀",
    " ",
    ". ",
    " The",
    " a",
    "'ll",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=5,
)


@cache
def ours_and_theirs(name):
    path = Path(tokens.vocabulary_path(name))
    encoder = tokens.Encoder(path.suffix, path.read_bytes())
    if path.suffix == ".model":
        return encoder, SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return encoder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(deadline=None, max_examples=300)
@given(texts=TRICKY_TEXTS)
def test_token_ids_and_counts_match_reference(name, texts):
    encoder, reference_encode = ours_and_theirs(name)
    column = pa.array(texts, pa.string())
    expected = [reference_encode(text or "") for text in texts]
    assert encoder.splits == name.endswith(".json")
    assert [row.tolist() for row in encoder.ids(column)] == expected
    assert encoder.count(column).tolist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_common_script_characters_match_reference_in_and_after_words(name):
    encoder, reference_encode = ours_and_theirs(name)
    text = "".join(
        f" {c} a{c}b {c}{c}. x{c}, {c}{chr(ord(c) + 1)}\n"
        for c in map(chr, range(0x3100))
    )
    assert encoder.ids(pa.array([text])).values.tolist() == reference_encode(text)


def test_small_batches_and_full_cache_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 1000)
    (encoder, reference_encode), text = (
        ours_and_theirs("byte_bpe_50k.json"),
        generate_text(1, 3000) + "x" * 2000,
    )
    assert encoder.ids(pa.array([text])).values.tolist() == reference_encode(text)


def test_counts_tokens_for_every_row_and_preserves_columns(spark, byte_bpe):
    _, reference_encode = ours_and_theirs("byte_bpe_50k.json")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000, "de")]),
        (None, "no id"),
        (3, "one"),
    ]
    counts_df = tokens.count_tokens(
        make_documents_df(spark, rows), byte_bpe, batch_bytes=20
    )
    assert collect_row_counts(
        counts_df, "doc_id", "n_bytes", "n_tokens", "size"
    ) == Counter(
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")), "mine")
        for doc_id, text in rows
    )
    assert tokens.count_tokens(make_documents_df(spark, []), byte_bpe).collect() == []


def test_query_matches_reference(spark, recorded):
    _, reference_encode = ours_and_theirs("byte_bpe_50k.json")
    rows = stored_rows(recorded, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(reference_encode(text)),
            n_tokens > 1024,
        )
        for doc_id, text in rows
    ]
    assert collect_row_counts(queries.token_counts(spark, recorded)) == Counter(
        expected
    )
