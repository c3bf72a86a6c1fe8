from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string, size string"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents with every oddity at once: NULLs, empty and very long
    texts, repeated rows, a repeated id, copies, and columns named like results."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=55))
    rows = []
    for i in range(120):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(1, 90)))
        if i % 7 == 0:
            text += "\n" + passage + "  tail " + text[:20]
        rows.append([i, text, "en", f"s{i % 5}"])
    rows[3][1] = rows[2][1]
    rows[5][1], rows[6][1], rows[8][1] = None, "", " \t\n"
    rows[9][3], rows[10][3] = None, None
    rows[11][1] = " ".join(rng.choices(vocabulary, k=30_000))
    rows[12][1] = "x" * 100_000
    rows[13][1] = "again and " * 400
    rows += [rows[20], rows[20], [21, "another text under a used id", None, None], [None, "no id at all", "en", "s1"]]
    return [(*r, None if r[1] is None else len(r[1]), "k", "c", "z") for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
