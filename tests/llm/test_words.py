import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tenderflow.llm import documents
from tenderflow.llm.words import TokenizedTexts
from tests.llm import corpus

TEXTS = st.lists(st.text("abAB1é .\n😀", max_size=30), max_size=5)


@given(TEXTS)
def test_tokens_are_alphanumeric_runs(texts):
    tokens = TokenizedTexts(texts)
    actual = [(tokens.rows[i], tokens.span(i, i)) for i in range(len(tokens))]
    expected = [
        (i, m.span()) for i, text in enumerate(texts) for m in re.finditer(r"\w+", text)
    ]
    assert actual == expected


@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    for n, hashes in enumerate(TokenizedTexts(texts).ngrams(3), 1):
        ngrams = [
            tuple(words[start : start + n])
            for words in tokenized
            for start in range(len(words))
        ]
        assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_token_hash_is_independent_of_chunk():
    assert (
        TokenizedTexts(["other text", "a WORD"]).hashes[-1]
        == TokenizedTexts(["word"]).hashes[0]
    )


def test_each_cjk_character_is_a_token():
    assert len(TokenizedTexts(["東京 is 大きい"])) == 6


def test_chunking_preserves_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(documents, "CHUNK_BYTES", 8)
    texts = ["abc", None, "x" * 50, "", "defgh", "ijklm"]
    chunks = list(documents.iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 2
    assert sum(chunks, []) == [text or "" for text in texts]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = corpus.documents(spark, [corpus.row(i, "text") for i in range(1000)])
    sampled_ids, repartitioned_ids = (
        {row.doc_id for row in documents.sample_by_id_hash(df, 20).collect()}
        for df in (docs, docs.repartition(3))
    )
    assert sampled_ids == repartitioned_ids
    assert len(sampled_ids) == 20
