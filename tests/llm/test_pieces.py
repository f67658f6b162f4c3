"""Sampled segmentations: lossless, reproducible, and drawn from the right distribution."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece

from encore.llm import pieces

TEXTS = {1: "The quick brown fox", 2: None, 3: "", 4: " ", 5: "  two  blanks \n\ttab", 6: "▁ literal ▁▁", 7: "日本語 \U0001f600 é ß",
         8: "x" * 1000, 9: "<s> </s> <0x41> <unk>", 10: "The quick brown fox", 11: "a\x00b"}


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


def test_decoding_is_lossless(documents, model):
    rows = pieces.decode(pieces.encode(documents(TEXTS), model), model).collect()
    assert {r.doc_id: r.decoded for r in rows} == TEXTS
    assert {r.doc_id: r.pieces for r in rows if r.doc_id in (2, 3)} == {2: None, 3: []}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in rows:
        if r.doc_id in (1, 5, 7, 8, 10):
            assert library.decode(r.pieces) == r.text


def test_checked_pieces_are_the_same_pieces(documents, model):
    rows = pieces.encode(documents(TEXTS), model, check=True).collect()
    assert all(r.lossless for r in rows)
    assert {r.doc_id: r.pieces for r in rows} == {r.doc_id: r.pieces for r in pieces.encode(documents(TEXTS), model).collect()}


def test_same_key_gives_same_pieces_however_rows_are_dealt(documents, model):
    texts = {i: f"some sampled words of document {i} " * 5 for i in range(60)}
    one = {r.doc_id: r.pieces for r in pieces.encode(documents(texts).repartition(1), model).collect()}
    many = {r.doc_id: r.pieces for r in pieces.encode(documents(texts).repartition(9), model).collect()}
    assert one == many
    other = {r.doc_id: r.pieces for r in pieces.encode(documents(texts), model, seed=1).collect()}
    assert sum(one[i] != other[i] for i in one) > 50


def test_segmentations_follow_their_weights(model):
    vocabulary = pieces.load_pieces(model)
    known = {t.decode(): vocabulary.weight[i + 1] for i, t in enumerate(vocabulary.text) if vocabulary.code[i + 1] and t.decode(errors="ignore").encode() == t}

    def ways(text):
        if not text:
            return {(): 1.0}
        return {(text[:n], *rest): known[text[:n]] * w for n in range(1, len(text) + 1) if text[:n] in known
                for rest, w in ways(text[n:]).items()}

    expected = ways(" winter")
    total = sum(expected.values())
    n = 40_000
    ids, begin = pieces._sample(vocabulary, ["winter"] * n, np.arange(n))
    drawn = Counter(tuple(vocabulary.text[i].decode() for i in ids[a:b]) for a, b in zip(begin, begin[1:]))
    assert set(drawn) <= set(expected)
    for way, weight in expected.items():
        share = weight / total
        assert abs(drawn[way] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_pieces_of_blanks_and_across_long_words(model, monkeypatch):
    vocabulary = pieces.load_pieces(model)
    n = 300
    ids, _ = pieces._sample(vocabulary, ["x\n" + " " * 12 + "return"] * n, np.arange(n))
    assert any(len(vocabulary.text[i]) > 1 and not vocabulary.text[i].strip() for i in ids)
    word = "international" * 12
    ids, begin = pieces._sample(vocabulary, [word] * n, np.arange(n))
    cuts = Counter(int(c) for a, b in zip(begin, begin[1:]) for c in np.cumsum([len(vocabulary.text[i]) for i in ids[a:b]]))
    assert all(cuts[c] < n for c in range(1, len(word) + 1))
    # Long words follow the same distribution as short ones: with equal random numbers they get equal pieces.
    texts = ["winter  international", "日本語の文 é\U0001f600", "    x = 1"] * 50
    short, _ = pieces._sample(vocabulary, texts, np.arange(150))
    monkeypatch.setattr(pieces, "WORD_CHARS", 0)
    monkeypatch.setattr(pieces, "LOOKUP_CHARS", 37)
    assert short.tolist() == pieces._sample(vocabulary, texts, np.arange(150))[0].tolist()


def test_every_document_comes_with_its_pieces(spark, documents, model, scratch):
    documents(TEXTS).write.parquet(f"{scratch}/documents.parquet")
    found = pieces.sampled_pieces(spark, scratch)
    assert found.columns == ["doc_id", "pieces", "lossless"]
    assert {r.doc_id: r.decoded for r in pieces.decode(found, model).collect()} == TEXTS


def test_empty_table(documents, model):
    assert pieces.decode(pieces.encode(documents({}), model), model).collect() == []
