"""Secret scans against plain Python, and what the ledger saves. All secrets are made up."""

import re
import uuid
from dataclasses import replace

from vigia.llm.secret_scans import RULES, scan_history, secret_digests

PLAIN = [
    (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    (re.compile("[0-9a-f]+"), 0, 32),
]
TEXTS = [
    None, "", "nothing", "é😀 token: secret: abcdefgh1 API_KEY='abcdefgh' token=secret=abcdefghij",
    "AKIAAKIA AKIA1234567890123 " + "ab0" * 12 + "\n" + "ab0" * 12, "password = 'short' passwd: long-enough", "token=12345678" * 50,
]


def test_spans(spark, tmp_path):
    docs = spark.createDataFrame([*enumerate(TEXTS), (90, TEXTS[3]), (None, TEXTS[4])], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_digests(docs, str(tmp_path / "ledger")).collect()}
    assert len(got) == len(TEXTS) + 2
    for i, text in enumerate(TEXTS):
        spans = sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(PLAIN) for m in p.finditer(text or "") if len(m[g]) >= least)
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        assert got[i].spans == ",".join(f"{RULES[k].kind}:{a}:{b}" for a, k, b in spans)
    assert got[90].spans == got[3].spans and got[None].spans == got[4].spans


def test_only_new_contents_and_rules_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / f"ledger-{uuid.uuid4().hex}")
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    first = {r.doc_id: r.spans for r in scan_history(docs, ledger).collect()}
    size = spark.read.parquet(ledger).count()
    assert size == len({t or "" for t in TEXTS})
    assert {r.doc_id: r.spans for r in scan_history(docs.union(docs.limit(2)), ledger).collect()} == first
    assert spark.read.parquet(ledger).count() == size
    changed = (*RULES[:4], replace(RULES[4], version=2))
    scan_history(docs, ledger, changed)
    assert spark.read.parquet(ledger).where("rules = array('key_block@2')").count() == size


def test_findings_of_former_rules_are_not_returned(spark, tmp_path):
    """Made-up key; the rule is narrowed, then widened again."""
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame([(1, "-----BEGIN RSA PRIVATE KEY----- token=12345678"), (2, "x" * 300_000)], "doc_id long, text string").selectExpr("*", "'x' as address", "1 as spans")

    def kinds(*rules):
        return {r.doc_id: [s.kind for s in r.spans] for r in scan_history(docs, ledger, rules).collect()}

    assert kinds(*RULES) == {1: ["key_block", "assign"], 2: []}
    assert kinds(*RULES[:4], replace(RULES[4], version=2, pattern="-----BEGIN EC PRIVATE KEY-----")) == {1: ["assign"], 2: []}
    assert kinds(*RULES[:4], replace(RULES[4], version=3)) == {1: ["key_block", "assign"], 2: []}
    assert scan_history(docs.limit(0), ledger).count() == 0
