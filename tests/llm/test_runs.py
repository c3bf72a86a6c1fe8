import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrank.llm.runs import LEAST, TIMES, collapsed, find_runs, periodic_runs, runs_of


def expected(words):
    """``start, end, period`` of all runs, by trying every period."""
    best = {}
    for period in range(len(words) // TIMES, 0, -1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(LEAST, TIMES * period):
                    best[start, i + period] = period
                start = i + 1
    return sorted((a, b, p) for (a, b), p in best.items())


def kept(words, runs):
    gone = {i for a, b, p in runs for i in range(a + p, b)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """A made-up text of nested repetitions."""
    out = [str(rng.randint(0, 3)) for _ in range(rng.randint(1, 6))]
    while len(out) < rng.choice([30, 200, 600]):
        kind = rng.random()
        if kind < 0.6:
            a = rng.randrange(len(out))
            piece = out[a : a + rng.randint(1, 40)]
            out += piece * rng.randint(1, 7) + piece[: rng.randrange(len(piece) + 1)]
        else:
            out += [str(rng.randint(0, 3)) for _ in range(rng.randint(1, 5))]
    return out


def test_same_runs_as_by_brute_force():
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(400)]
    total = 0
    for words, (_, runs) in zip(texts, find_runs([" ".join(w) for w in texts]), strict=True):
        expect = expected(words)
        assert sorted(map(tuple, runs.tolist())) == expect
        total += len(expect)
    assert total > 500


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=24, max_size=150))
def test_runs_over_two_words(words):
    assert runs_of(np.array([*words, 9])).tolist() == [list(r) for r in sorted(expected(words), key=lambda r: (r[0], r[2]))]


def test_column_over_odd_texts(spark, odd_docs, odd_rows, no_docs):
    got = odd_docs.select("text", periodic_runs("text").alias("found")).select("text", "found.*").collect()
    assert len(got) == len(odd_rows)
    for r in got:
        words = (r["text"] or "").split()
        runs = expected(words) if len(words) < 2000 else []
        assert r["n_words"] == len(words)
        assert [(x["start"], x["start"] + x["length"], x["period"]) for x in r["runs"]] == sorted(runs, key=lambda x: (x[0], x[2]))
        assert r["collapsed"] == kept(words, runs)
    assert any(r["runs"] for r in got)
    assert no_docs.select(periodic_runs("text")).count() == 0


@pytest.mark.parametrize("period", [1, 7, 8, 9, 15, 16, 100, 5000])
def test_long_texts(period):
    words = [str(i % period) for i in range(30_000)]
    ((own, runs),) = find_runs([" ".join(["start", *words, "end"])])
    assert runs.tolist() == [[1, 30_001, period]]
    assert collapsed(own, runs) == " ".join(["start", *words[:period], "end"])
