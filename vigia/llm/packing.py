"""Token sequences of fixed length, packed from similar documents.

Each document's tokens are hashed into a vector of a few dimensions, whose
place on a Hilbert curve is the document's key. Spark range-sorts the documents
by that key, long ones in parts so that partitions are even, and each partition
is cut into sequences along the curve, so the documents that share a sequence
resemble each other. Documents are cut where a sequence is full; what a
partition has left at its end fills sequences whose lengths are powers of two,
so there is no padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import mix, slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS, BITS = 4, 15
#: Words whose ids a task remembers, about 150 bytes each.
REMEMBERED_WORDS = 800_000

#: ASCII and Latin-1 letters: words of these alone need no normalising but lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordTokenizer:
    """Encodes with a `tokenizers` vocabulary that drops white space (word_bpe_49k.json).

    Its tokens never reach over white space, so each distinct word is encoded
    once and remembered. Plain words go straight to the vocabulary's model.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or "$^")
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        # The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256.
        self._alphabet = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self._words: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self._model.tokenize(word.lower())]
        elif _PLAIN.fullmatch(word) and not self._added.search(word):
            pieces = _PIECES.findall(word.lower())
            if not word.isascii():
                pieces = [p.encode().decode("latin-1").translate(self._alphabet) for p in pieces]
            ids = [t.id for p in pieces for t in self._model.tokenize(p)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array("H", ids).tobytes()

    def forget(self) -> None:
        """Free the remembered words."""
        self._words.clear()

    def __call__(self, text: str) -> bytes:
        """Ids of the whole text, 16 bits each."""
        # Python also splits at these, which the vocabulary takes as signs.
        words = text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else _SPACE.split(text)
        known = self._words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        ids = list(map(known.get, words))
        if None in ids:
            for i, word in enumerate(words):
                if ids[i] is None:
                    ids[i] = known[word] = known.get(word) or self._encode(word)
        return b"".join(ids)


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points with integer coordinates of
    `bits` bits (one row each), after J. Skilling's transform."""
    x = [places[:, i].astype(np.int64) for i in range(places.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] >> level) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swapped)
            if i:
                x[i] = x[i] ^ swapped
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key


def _directions() -> np.ndarray:
    """For each 16-bit id, a pseudo-random vector of ones and minus ones."""
    bits = mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1))
    return np.stack([((bits >> np.uint64(i)) & np.uint64(1)).astype(np.float32) * 2 - 1 for i in range(DIMENSIONS)], axis=1)


@lru_cache(1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One for each worker, whatever the number of its tasks."""
    return WordTokenizer(vocabulary)


def _tokenize(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(vocabulary.value)
        directions = _directions()
        end = np.uint16(END_OF_DOCUMENT).tobytes()
        for batch in slices(batches, "text", 1 << 20):
            tokens = [encode(text or "") + end for text in batch.column("text").to_pylist()]
            ids = np.frombuffer(b"".join(tokens), dtype=np.uint16)
            starts = np.cumsum([0] + [len(t) // 2 for t in tokens[:-1]])
            sums = np.stack([np.add.reduceat(directions[:, i][ids], starts, dtype=np.float64) for i in range(DIMENSIONS)], axis=1)
            unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
            places = np.clip((unit + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            rows = [(doc, key, at // 2, len(t) // 2, t[at : at + 2 * SEQUENCE_TOKENS])
                    for doc, key, t in zip(batch.column("doc_id").to_pylist(), hilbert_keys(places, BITS).tolist(), tokens, strict=True)
                    for at in range(0, len(t), 2 * SEQUENCE_TOKENS)]
            kinds = {"doc_id": pa.int64(), "curve_key": pa.int64(), "start": pa.int64(), "doc_tokens": pa.int64(), "tokens": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))
        encode.forget()  # the worker lives on and serves other jobs, which need the memory

    return run


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to `n`, largest first."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into sequences. Only the open sequence is held."""
    sequence = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    open_pieces: list[tuple] = []
    room = SEQUENCE_TOKENS

    def written() -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "token_ids" else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)

    for batch in batches:
        for doc, start, total, tokens in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "tokens")), strict=True):
            ids = np.frombuffer(tokens, dtype=np.uint16)
            at = 0
            while at < len(ids):
                n = min(room, len(ids) - at)
                open_pieces.append((doc, start + at, n, total, sequence, SEQUENCE_TOKENS - room, ids[at : at + n].astype("<u4").tobytes()))
                at, room = at + n, room - n
                if not room:
                    rows.extend(open_pieces)
                    open_pieces, room, sequence = [], SEQUENCE_TOKENS, sequence + 1
                    if len(rows) >= 2000:
                        yield written()
    free = 0
    lengths = iter(powers_of_two(SEQUENCE_TOKENS - room))
    sequence -= 1
    for doc, at, n, total, _, _, ids in open_pieces:
        done = 0
        while done < n:
            if not free:
                size = free = next(lengths)
                sequence += 1
            part = min(free, n - done)
            rows.append((doc, at + done, part, total, sequence, size - free, ids[4 * done : 4 * (done + part)]))
            done, free = done + part, free - part
    yield written()


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack all documents (`doc_id, text`) into sequences of at most 2048 tokens.

    Returns one row per piece of a document: `doc_id, start` (its tokens
    before the piece), `length, doc_tokens, sequence_id, offset` (place in the
    sequence, without gaps) and `token_ids` (unsigned 32-bit, little-endian).
    Each document ends with token 1; a NULL text is only that token. Rows that
    repeat an id are documents of their own. The tokenizer's file is read by
    the driver only.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    # Kept, as Spark reads the keys once to sample the range splitters and again to sort.
    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _tokenize(vocabulary), "doc_id long, curve_key long, start long, doc_tokens long, tokens binary").checkpoint()
    # With the id, a group of copies may be split, and with the start, a long document.
    keys = ["curve_key", "doc_id", "start"]
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tokens.repartitionByRange(shuffles, *keys).sortWithinPartitions(*keys).drop("curve_key").mapInArrow(
        _cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
