"""Credential scan against a plain-Python scan of the same documents."""

import re

from vigia.operators.quality import SECRET_CONTENT_PATTERNS, SECRET_FILE_PATTERNS, scan_secrets


def _python_scan(docs):
    out = []
    for doc_id, source, text in docs:
        names = [p for p in SECRET_FILE_PATTERNS if source is not None and re.match(p, source, re.IGNORECASE)]
        if names:
            out += [(doc_id, p, 1, None) for p in names]
            continue
        for p in SECRET_CONTENT_PATTERNS:
            for i, m in enumerate(re.finditer(p, text or ""), start=1):
                s = m.group(0)
                out.append((doc_id, p, i, s[:4] + "*" * max(len(s) - 4, 0)))
    return sorted(out, key=str)


def test_scan_matches_python(spark):
    # All keys, passwords and file names below are made up for the test.
    docs = [
        (1, "notes.md", 'config\nAPI_KEY = "abc123"\nother\nAPI_KEY="zz"\n'),
        (2, ".env.production", 'PASSWORD="must not be scanned"'),
        (3, "deploy/app_credentials.json", "{}"),
        (4, "server.PEM", None),
        (5, "readme.txt", "api_key = 'lower case does not count'"),
        (6, "a.py", "TOKEN='x' and SECRET = \"y\" then TOKEN='z'"),
        (7, None, "PASSWORD = 'p1'\nPASSWORD='p2' # PASSWORD='p3'"),
        (8, "empty.txt", ""),
        (9, "split.txt", 'API_KEY = "\nvalue"'),
        (10, ".env.pem", "TOKEN='t'"),
        (11, "notes.md", 'config\nAPI_KEY = "abc123"\nother\nAPI_KEY="zz"\n'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, source string, text string")
    got = sorted((tuple(r) for r in scan_secrets(df).collect()), key=str)
    assert got == _python_scan(docs)
    # greedy: one TOKEN match runs from the first TOKEN to the last quote of the line
    token6 = [r for r in got if r[0] == 6 and r[1].startswith("TOKEN")]
    assert [(r[2], len(r[3])) for r in token6] == [(1, len("TOKEN='x' and SECRET = \"y\" then TOKEN='z'"))]
    assert not any(r[0] in (5, 8, 9) for r in got)
