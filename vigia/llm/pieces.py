"""Token ids of whole texts by a SentencePiece model of merge type, and back.

Such a model joins neighbouring pieces in order of their scores. That each
prefix of a text has exactly one last token follows from it: of the pieces that
end there, the one that can stand after the last token of what comes before.
An automaton finds the pieces that end at each place, a test of neighbours
picks the one that fits, and the ids are read off backwards from the end. Time
grows with the length of a text, not with the number of merges.
"""

from __future__ import annotations

import codecs
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigia.llm.words import slices

SPACE = "▁"
#: Words and pairs of pieces that a task remembers, about 150 bytes each.
REMEMBERED = 800_000
REMEMBERED_LENGTH = 64

_LETTERS, _SIGNS = r"[^\W\d_²³¹¼-¾]+", rf"(?:[^\w{SPACE}]|[\d_²³¹¼-¾])+"
#: Ways to cut a text, the finer one first. One is right if no piece reaches over a cut.
_CUTS = [re.compile(rf"{SPACE}+(?:{_LETTERS}|{_SIGNS})?|{_LETTERS}|{_SIGNS}"), re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), re.compile("(?s).+")]


class MergeTokenizer:
    """Encodes and decodes as the library does with a merge model that has byte
    pieces, puts a space before each text and does not normalise."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        self.end = vocabulary.eos_id()
        self._bytes = [0] * 256
        self._surfaces = [b""] * len(ids)
        self._scores: dict[str, float] = {}
        pieces: dict[str, int] = {}
        for i in ids:
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._surfaces[i] = bytes([int(piece[3:5], 16)])
            elif vocabulary.is_unknown(i):
                self._surfaces[i] = " ⁇ ".encode()
            elif not vocabulary.is_control(i):
                self._surfaces[i] = piece.replace(SPACE, " ").encode()
                self._scores[piece] = vocabulary.get_score(i)
                pieces[piece] = i
        self._ids = pieces
        self._opening = {i for piece, i in pieces.items() if piece[0] == SPACE}
        self._cut = next(cut for cut in _CUTS if all(map(cut.fullmatch, pieces))).findall
        self._halves: dict[str, list[str]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in pieces:
            # A piece that its own characters do not merge to is no token of any text.
            if halves := self._merge(piece):
                self._halves[piece] = halves
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._fits: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    def _merge(self, piece: str) -> list[str] | None:
        """The one or two parts that `piece` is made of last, or None if its
        characters do not come together. The pair with the best score is joined
        first, of equal ones the leftmost."""
        parts = list(piece)
        while len(parts) > 2:
            pairs = [(self._scores[joined], -at) for at in range(len(parts) - 1) if (joined := parts[at] + parts[at + 1]) in self._scores]
            if not pairs:
                return None
            at = -max(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are next to each other: at no time
        while both were made was it better to join what touched."""
        if len(self._fits) > REMEMBERED:
            self._fits.clear()
        fits = self._fits[left, right] = self._apart(left, right)
        return fits

    def _apart(self, left: str, right: str) -> bool:
        # What was joined next, and whether that was to the right; it goes back in time.
        score, after = -math.inf, False
        while True:
            joined = self._scores.get(left + right)
            if joined is not None and (joined > score or (joined == score and after)):
                return False
            if len(left) == len(right) == 1:
                return True
            after = len(left) == 1 or (len(right) > 1 and self._scores[right] <= self._scores[left])
            if after:
                score, right = self._scores[right], self._halves[right][0]
            else:
                score, left = self._scores[left], self._halves[left][1]

    def _encode(self, word: str) -> bytes:
        last: list[str | None] = [None] * (len(word) + 1)
        known = self._fits
        for at, piece in self._automaton.iter(word):
            end = at + 1
            if last[end] is None:
                before = last[end - len(piece)]
                # Before a character that no piece has, anything can stand.
                if before is None or (known[before, piece] if (before, piece) in known else self._neighbours(before, piece)):
                    last[end] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece is None:
                ids.extend(self._bytes[b] for b in reversed(word[end - 1].encode()))
                end -= 1
            else:
                ids.append(self._ids[piece])
                end -= len(piece)
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, 32 bits each, without an end."""
        if not text:
            return b""
        words = self._cut(SPACE + text.replace(" ", SPACE))
        known = self._words
        if len(known) > REMEMBERED:
            known.clear()
        ids = list(map(known.get, words))
        if None in ids:
            for at, word in enumerate(words):
                if ids[at] is None:
                    ids[at] = known.get(word) or self._encode(word)
                    if len(word) <= REMEMBERED_LENGTH:
                        known[word] = ids[at]
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; each byte that belongs to no character becomes U+FFFD."""
        text = b"".join(map(self._surfaces.__getitem__, ids)).decode(errors="replace-each-byte")
        first = next((i for i in ids if self._surfaces[i]), None)
        return text[1:] if first in self._opening else text


codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))


@lru_cache(1)
def _tokenizer(model: bytes) -> MergeTokenizer:
    """One for each worker, whatever the number of its tasks."""
    return MergeTokenizer(model)


def _shared_model(df: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of all documents (`doc_id, text`), with an end id and no other mark.

    Returns one row per input row: `doc_id` and `ids`. A NULL or empty text is
    only the end id. Other columns are left out; rows that repeat an id stay.
    Characters without a piece become pieces of their UTF-8 bytes. The driver
    alone reads the model's file.
    """
    model = _shared_model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)
        end = array("i", [tokenizer.end]).tobytes()
        for batch in slices(batches, "text", 1 << 20):
            found = [tokenizer.encode(text or "") + end for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, ids)], names=["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """`tokens` (`doc_id, ids`) with the `text` that the ids stand for; NULL ids are an empty text."""
    model = _shared_model(tokens, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [tokenizer.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
