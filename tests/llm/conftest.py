"""Lets Spark's Python workers import the library, and makes small texts for the tests."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: near copies, shared passages, repeated rows, nulls, blanks and one very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(900)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = words(150), words(60)
    rows = [(0, " ".join(base))]
    for i in range(1, 60):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(0, 6)):
            copy[at] = rng.choice(vocabulary)
        rows.append((i, " ".join(copy[:150 - rng.choice([0, 0, 12])])))
    rows += [(i, " ".join(words(rng.randint(5, 90)) + passage + words(rng.randint(0, 90)))) for i in range(60, 90)]
    rows += [(i, " ".join(words(rng.randint(1, 200)))) for i in range(90, 120)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One two"), (204, "one  TWO"), (205, "Élan élan x\x85y"),
             (206, " ".join(words(30_000))), (207, "na " * 300), (208, "na " * 400), rows[3], rows[3], (5, "other text"),
             (None, " ".join(base)), (None, None)]
    return spark.createDataFrame([(i, t, "other", 1.5) for i, t in rows],
                                 "doc_id bigint, text string, source string, n_words double").repartition(4)
