"""Packed sequences give back every document's tokens."""

import itertools
import os

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vigia.llm import packing
from vigia.llm.packing import WordTokenizer, hilbert_keys, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_words_are_encoded_like_whole_texts(tokenizer, rows):
    odd = ["<|endoftext|> a,<|startoftext|>", "it's 'S DON'T «» ...''ve", "ÀÉ\u0301 é İ ß ẞ x²½ ª µ", "a\xa0b\u2003c\x85d\x1ce\x1f f", "日本 текст ÅÅ ΣΑΣ", "x" * 300, "a\x00b \x7f soft\xadhyphen × ÷"]
    with open(PATH, encoding="utf-8") as file:
        encode = WordTokenizer(file.read())
    for text in odd + [t for _, t, *_ in rows if t]:
        assert np.frombuffer(encode(text), np.uint16).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_no_words_are_remembered_after_a_task():
    with open(PATH, encoding="utf-8") as file:
        vocabulary = SimpleNamespace(value=file.read())
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(["one two three", "three four"])], names=["doc_id", "text"])
    assert sum(b.num_rows for b in packing._tokenize(vocabulary)(iter([batch]))) == 2
    assert not packing._tokenizer(vocabulary.value)._words


def test_curve_visits_every_place_once_in_single_steps():
    places = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(places, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(places[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_round_trip(docs, rows, tokenizer, no_docs):
    pieces = pack(docs, PATH).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        sequences.setdefault(p.sequence_id, []).append(p)
    for parts in sequences.values():
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        length = sum(p.length for p in parts)
        assert length <= 2048 and length & (length - 1) == 0
        for p in parts:
            assert len(p.token_ids) == 4 * p.length
    repeated = {i for i in range(-1, len(rows)) if sum((-1 if r[0] is None else r[0]) == i for r in rows) > 1}
    for p in sorted(pieces, key=lambda p: p.start):
        documents.setdefault(-1 if p.doc_id is None else p.doc_id, []).append(p)
    for doc, text, *_ in rows:
        if doc is not None and doc not in repeated:
            ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in documents[doc]), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert {p.doc_tokens for p in documents[doc]} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert pack(no_docs, PATH).count() == 0
