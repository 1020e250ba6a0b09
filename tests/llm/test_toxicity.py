"""Toxicity scores on documents that the model has not seen."""

import random
import tracemalloc
import zlib

import pyarrow as pa

from vigia.llm import toxicity as module
from vigia.llm.toxicity import remove_toxic, toxicity


def test_held_out_accuracy(spark):
    """Made-up texts: toxic ones hold a word of two invented stems; half of them carry no label."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiorstn", k=rng.randint(2, 8))) for _ in range(2000)]
    texts, toxic = [], []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(5, 150))
        toxic.append(i % 7 == 0)
        if toxic[-1]:
            text[rng.randrange(len(text))] = rng.choice(["grumpf", "zwack"]) + rng.choice(words)
        texts.append(" ".join(text))
    docs = spark.createDataFrame([*enumerate(texts), (9001, None), (9002, ""), (None, texts[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if rng.random() < 0.5] + [(3, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity(docs, labels).collect()
    assert len(got) == 1503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    seen = [r for r in got if r.doc_id is not None and r.doc_id < 9000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in seen)
    tested = [(toxic[r.doc_id], r.predicted) for r in seen if r.held_out]
    assert sum(t and p for t, p in tested) >= 0.9 * sum(t for t, _ in tested)
    assert sum(p and not t for t, p in tested) <= 0.02 * len(tested)
    assert not any(r.predicted for r in got if r.doc_id in (9001, 9002))
    assert remove_toxic(docs, labels).count() == sum(not r.predicted for r in got)
    assert toxicity(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity(docs.limit(0), labels).count() == 0


def test_memory_does_not_grow_with_the_batch():
    """Made-up texts of 8 MB in one batch."""
    batch = pa.RecordBatch.from_arrays([pa.array([False, True] * 2000), pa.array(["lorem ipsum dolor sit " * 91] * 4000)], names=["toxic", "text"])
    tracemalloc.start()
    counted = sum(sum(part.column("toxic").to_pylist()) for part in module._count_features(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 2000 * len({w[:n] + str(n) for w in ("lorem", "ipsum", "dolor", "sit") for n in (4, 5, 6, 99)})
    assert peak < 120 << 20
