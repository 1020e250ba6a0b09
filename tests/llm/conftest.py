"""Made-up documents with copies, near copies and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, matches int"


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, ...) rows; the extra columns clash with names that operators use."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeiorstné", k=rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(120)]
    base = rng.choices(vocabulary, k=150)
    for _ in range(60):  # near copies that link in chains
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [texts[0]] * 40 + [texts[1].replace(" ", " \n\t")] * 3 + [texts[2].upper()]
    texts += [None, "", " \n", "x", "x", " ".join(rng.choices(vocabulary, k=30_000))]
    rng.shuffle(texts)
    found = [(i, t, "extra", i) for i, t in enumerate(texts)]
    return found + found[:5] + [(None, texts[0], None, None), (None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
