"""Piece ids equal those of the library and give the text back."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from vigia.llm.pieces import SPACE, MergeTokenizer, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts with runs of spaces, marks of the vocabulary and characters without a piece.
ODD = [" ", "  ", " a  b ", "a\n\n b\t", "</s> <s><unk> <0x41>", f"x{SPACE}{SPACE}y", "日本語 текст é é \U0001f9ff\U0001f9ff", "a\x00b", "ab" * 3000, "-" * 999, " " * 97 + "z"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_any_text_is_encoded_like_the_library_does(library):
    with open(PATH, "rb") as file:
        tokenizer = MergeTokenizer(file.read())
    rng = random.Random(5)
    pieces = [library.id_to_piece(i).replace(SPACE, " ") for i in range(3, 32000)]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(3000)] + ["".join(rng.choices("aeinrst -=.0\n", k=rng.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = list(memoryview(tokenizer.encode(text)).cast("i"))
        assert ids == library.encode(text), text
        assert tokenizer.decode(ids) == library.decode(ids), text


def test_broken_bytes_and_marks_are_decoded_like_the_library_does(library):
    with open(PATH, "rb") as file:
        tokenizer = MergeTokenizer(file.read())
    for ids in ([], [1, 2], [0, 300], [3 + 0xE3, 3 + 0x81, 300], [1, 28705, 264, 2], [3 + 0xC3, 3 + 0xA9]):
        assert tokenizer.decode(ids) == library.decode(ids)


def test_whole_documents(spark, docs, rows, no_docs, library):
    found = decode(encode(docs, PATH), PATH).collect()
    expected = [(doc, library.encode(text or "", add_eos=True), text or "") for doc, text, *_ in rows]
    order = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert [tuple(r) for r in sorted(found, key=order)] == sorted(expected, key=order)
    assert decode(encode(no_docs, PATH), PATH).count() == 0
    assert decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), PATH).first().text == ""
