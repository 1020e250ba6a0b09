"""Exact and near duplicates against brute force."""

import hashlib
import re
from collections import defaultdict

import pytest

from vigia.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from vigia.llm.near_duplicates import band_shape, drop_near_duplicates, near_duplicates


def normal(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[hashlib.sha256(normal(text).encode()).hexdigest()].append(doc)
    got = defaultdict(list)
    for r in exact_duplicates(docs).collect():
        got[r.text_sha256].append(r)
    assert got.keys() == groups.keys()
    for digest, ids in groups.items():
        smallest = min((i for i in ids if i is not None), default=None)
        assert len(got[digest]) == len(ids)
        assert {(r.keep_id, r.group_size) for r in got[digest]} == {(smallest, len(ids))}
        assert [r.doc_id for r in got[digest] if r.kept] == [smallest]


def test_exact_copies_are_dropped_with_all_columns(docs, rows, no_docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {normal(t) for _, t, *_ in rows}
    assert drop_exact_duplicates(no_docs).count() == exact_duplicates(no_docs).count() == 0


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [85, 80])
def test_near_groups(docs, rows, percent):
    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = near_duplicates(docs, percent=percent).collect()
    assert len(got) == len(rows)
    sizes = dict(sets)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sizes[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    assert len({r.component_id for r in got}) < len(sizes) - 60


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_bands_seldom_miss_a_pair(percent):
    bands, rows = band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1 / 85_000


def test_near_groups_in_small_blocks(docs, monkeypatch):
    """A cluster that is split over many blocks gives the same groups."""
    whole = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    monkeypatch.setattr("vigia.llm.near_duplicates.BLOCK_SHINGLES", 1000)
    monkeypatch.setattr("vigia.llm.near_duplicates.BROADCAST_IDS", 0)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == whole


def test_near_copies_are_dropped(docs, no_docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in near_duplicates(docs).where("kept").collect()}
    assert drop_near_duplicates(no_docs).count() == 0
