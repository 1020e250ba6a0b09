"""Benchmark passages against a search of all windows."""

import hashlib
import re

import pytest

from vigia.llm.contamination import benchmark_overlap, remove_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def items(rows):
    texts = [t for _, t, *_ in rows if t and len(t.split()) > 60]
    return [(1, " ".join(texts[0].split()[20:50]).upper()), (2, "so! " + " ".join(texts[1].split()[:14]) + " und"), (3, texts[0].split()[3]),
            (4, " ".join(texts[2].split()[5:9])), (5, None), (6, "..."), (10, " ".join(texts[0].split()[30:60])), (10, "x"), (None, texts[3])]


@pytest.mark.parametrize("block_bytes", [64 << 20, 200])
def test_overlap(spark, docs, rows, items, monkeypatch, block_bytes):
    monkeypatch.setattr("vigia.llm.contamination.BLOCK_BYTES", block_bytes)
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[i : i + 13]), set()).add("" if item is None else str(item))
    expected = []
    for doc, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((-1 if doc is None else doc, len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(-1 if r.doc_id is None else r.doc_id, *r[1:6]) for r in benchmark_overlap(docs, benchmark).collect()]
    assert sorted(got) == sorted(expected)
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not e[-1] for e in expected)


def test_longest_match_and_empty_tables(spark, docs, no_docs):
    text = " ".join(f"w{i}" for i in range(40))
    benchmark = spark.createDataFrame([("q", f"a {text} b")], "item_id string, text string")
    one = spark.createDataFrame([(1, f"c d {text} e")], "doc_id long, text string")
    match, = benchmark_overlap(one, benchmark).first().matches
    assert (match.start, match.length, match.item_id, match.item_start) == (2, 40, "q", 1)
    assert benchmark_overlap(no_docs, benchmark).count() == 0
    assert benchmark_overlap(docs, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0
