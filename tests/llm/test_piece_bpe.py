"""The symbol-pair agenda gives the ids of the sentencepiece library, whatever the text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm.piece_bpe import SHORT_WORD, PieceEncoder, encode_texts


@pytest.fixture(scope="module")
def model() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model) -> PieceEncoder:
    return PieceEncoder(model)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t▁aeinrst.,é"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_words_merge_as_in_the_library(encoder, text):
    # The words' own merges are compared, not the ids that the encoder keeps after its check.
    (words,) = encoder.learn([text])
    assert [i for w in words for i in encoder.merge(w)] == encoder.library.encode(text)


def test_every_row_is_encoded_and_read_back(spark, model, encoder):
    texts = [None, "", " ", "a  b ", "İ 漢字\n\nx", "a  b ", "ab" * 40_000, "word " * 300_000]
    docs = spark.createDataFrame([(i or None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id or 0: (r.ids, r.decoded) for r in encode_texts(docs, model).collect()}
    for i, text in enumerate(texts):
        ids = encoder.library.encode(text or "", add_eos=True)
        assert got[i] == (ids, encoder.library.decode(ids))
    assert encode_texts(docs.limit(0), model).collect() == []


@settings(max_examples=300, deadline=None)
@given(word=st.text(st.sampled_from("▁aeinrstol,é漢"), min_size=1, max_size=SHORT_WORD))
def test_short_words_merge_as_long_ones_do(encoder, word):
    assert encoder._merge_short(word) == encoder._merge_long(word)
