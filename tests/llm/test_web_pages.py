"""Web archives read back, and URL verdicts."""

import gzip
import hashlib
import io
import random

from vigia.llm.url_filter import Rule, filter_urls
from vigia.llm.web_archive import CHUNK_BYTES, archived_payloads, read_archives, read_records, write_archives, write_record

PAGES = [(1, None, None), (2, "http://a/", ""), (3, "a b", "x" * 999), (4, "http://é.org/ü\r\nX: y", "x" * 999), (5, "u://h", "é" * 600),
         (6, "u://h/", "é" * 600), (7, "u://h/7", "y" * 3_000_000), (8, "", "y" * 3_000_000), (9, "u://h/9", "z" * 2000), (None, "u://h/n", "n" * 2000)]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, sha1 int")
    got = {r.page_id: r[1:] for r in archived_payloads(pages, str(tmp_path)).collect()}
    assert len(got) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        holder = max(p for p, _, h in PAGES if (h or "") == (html or "") and p is not None) if page else None
        revisit = len(data) >= 1000 and page != holder
        assert got[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", holder if revisit else None)
    assert archived_payloads(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_pages_that_repeat_an_id_keep_their_payloads(spark, tmp_path):
    rows = [(7, "u://h", "a" * 2000), (7, "u://h", "b" * 3000), (3, "u://h", "a" * 2000), (7, "u://h", "b" * 3000)]
    got = sorted(tuple(r) for r in archived_payloads(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path)).collect())
    digest = {n: hashlib.sha1(c * n).hexdigest() for n, c in ((2000, b"a"), (3000, b"b"))}
    assert len(got) == 4 and all(r[2] == digest[r[1]] for r in got)
    assert [r[0:2] + r[3:] for r in got if r[0] == 3] == [(3, 2000, "revisit", 7)]


def test_long_payloads_come_in_chunks(spark, tmp_path):
    page = spark.createDataFrame([(1, "u://h", "ab" * CHUNK_BYTES)], "page_id long, url string, html string")
    chunks = read_archives(write_archives(page, str(tmp_path))).orderBy("chunk").collect()
    assert [len(c.data) for c in chunks] == [CHUNK_BYTES] * 2 and [c.last for c in chunks] == [False, True]
    assert chunks[0].sha1_so_far == hashlib.sha1(b"ab" * (CHUNK_BYTES // 2)).hexdigest()
    assert chunks[1].sha1_so_far == chunks[1].declared_sha1


def test_record_is_a_member_of_its_own():
    out = io.BytesIO()
    for k in range(2):
        write_record(out, k, "http://h/", memoryview(b"hello"), hashlib.sha1(b"hello").hexdigest(), None, "2020-01-01T00:00:00Z")
    with gzip.open(io.BytesIO(out.getvalue())) as stream:
        assert [(r["page_id"], r["data"]) for r in read_records(stream)] == [(0, b"hello"), (1, b"hello")]


def test_rules_and_parts(spark):
    urls = {None: ("", ""), "": ("", ""), "x.net/": ("", ""), "HTTP://EX.Example.NET?x=/en/": ("ex.example.net", ""), "http://É.net/a://b#c": ("É.net", "/a://b"),
            "u://a.example.net/en/1?q": ("a.example.net", "/en/1"), "u://notexample.net/en/": ("notexample.net", "/en/"), "u://example.com/de/": ("example.com", "/de/")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [(r.host, r.path, r.rule) for r in filter_urls(pages).orderBy("page_id").collect()]
    assert got == [(*parts, rule) for parts, rule in zip(urls.values(), [None, None, None, None, "net/", "example.net/en/", "net/", "example.com/de/"], strict=True)]
    assert filter_urls(pages.limit(0)).count() == 0


def test_model_tells_hosts_apart(spark):
    """Made-up hosts of two kinds; a third of them has no rule."""
    rng = random.Random(2)
    vowels, rare = "aeiou", "xqzjw"
    rows = [(i, f"https://{"".join(rng.choices(vowels if i % 2 else rare, k=8))}.{('good' if i % 2 else 'bad') if i % 3 else 'open'}/p{i}") for i in range(900)]
    rules = (Rule("good", "/", "allow"), Rule("bad", "/", "block"))
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(got) == 300
    assert sum(r.verdict == ("allow" if r.page_id % 2 else "block") for r in got) >= 290


def test_model_reads_the_query(spark):
    """Made-up redirects that differ only after the question mark."""
    rng = random.Random(4)
    rows = [(i, f"https://{'open' if i % 3 == 0 else 'good' if i % 2 else 'bad'}/to?u={''.join(rng.choices('aeiou' if i % 2 else 'xqzjw', k=12))}") for i in range(900)]
    rules = (Rule("good", "/", "allow"), Rule("bad", "/", "block"))
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(got) == 300
    assert sum(r.verdict == ("allow" if r.page_id % 2 else "block") for r in got) >= 290
