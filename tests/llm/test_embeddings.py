import numpy as np
import pytest
from pyspark.sql import functions as F

from newsrank.llm.embeddings import near_duplicates
from newsrank.llm.neighbours import PrefixForest, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    base = rng.normal(size=(700, 24))
    for i in range(0, 700, 5):
        base[i] = base[i // 50 * 50] + rng.normal(size=24) * rng.choice([0, 0.02, 0.25])
    rows = [[i, base[i].astype("f4").tolist()] for i in range(700)]
    rows[1][1], rows[2][1] = None, [0.0] * 24
    rows[3][1], rows[4][1], rows[6][1] = [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23
    return [(*r, 0, "k", "s") for r in rows]


def cosines(vectors):
    ok = [i for i, r in enumerate(vectors) if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([vectors[i][1] for i in ok], "f4").astype("f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    return ok, unit @ unit.T


def test_links_match_all_pairs(spark, vectors):
    ok, cosine = cosines(vectors)
    near = cosine >= 0.95
    label = np.arange(len(ok))
    for _ in range(30):
        label = np.array([label[row].min() for row in near])
    expect = {i: (0, i, True) for i in range(700)}
    expect |= {i: (int(near[k].sum()) - 1, ok[label[k]], ok[label[k]] == i) for k, i in enumerate(ok)}
    frame = spark.createDataFrame(vectors, SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(frame).collect()}
    assert got == expect
    assert max(n for n, _, _ in got.values()) > 5
    assert near_duplicates(frame.limit(0)).count() == 0


def test_neighbours_found(spark, vectors):
    ok, cosine = cosines(vectors)
    np.fill_diagonal(cosine, -2)
    frame = spark.createDataFrame(vectors, SCHEMA)
    rows = nearest(frame, F.col("vec_id") % 10 == 0).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = total = 0
    for k, i in enumerate(ok):
        if i % 10:
            continue
        best = sorted(range(len(ok)), key=lambda j: (-round(cosine[k, j], 12), ok[j]))[:5]
        assert [s for _, s in got[i]] == sorted((s for _, s in got[i]), reverse=True)
        assert all(abs(s - cosine[k, ok.index(v)]) < 1e-12 for v, s in got[i])
        hits += len({v for v, _ in got[i]} & {ok[j] for j in best})
        total += 5
    assert hits / total >= 0.9


def test_few_rows_and_ties(spark):
    rows = [(i, [1.0, 2.0 if i else 1.0], 0, "", "") for i in range(4)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = nearest(frame, F.col("vec_id") == 1).select("rank", "vec_id").collect()
    assert sorted(got) == [(1, 2), (2, 3), (3, 0)]
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_copies_do_not_stand_in_for_others(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(100, 24)).astype("f4")
    base[60:] = base[7]  # copies of one vector do not stand in for others
    frame = spark.createDataFrame([(i, v.tolist(), 0, "", "") for i, v in enumerate(base)], SCHEMA)
    unit = base.astype("f8") / np.linalg.norm(base.astype("f8"), axis=1)[:, None]
    asked = [0, 20, 40]
    got = nearest(frame, F.col("vec_id").isin(asked)).orderBy("query_id", "rank").collect()
    for q in asked:
        cosine = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(100), -cosine)) if i != q][:5]
        assert [r["vec_id"] for r in got if r["query_id"] == q] == best


def test_extreme_vectors_and_odd_keys(spark):
    rows = [(1, [1e200, 2e200]), (2, [1e-200, 2e-200]), (3, [3.0, 1.0]), (3, [3.0, 1.0]), (None, [1.0, 2.0]), (1, [5e200, 1e200])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(frame, F.col("vec_id") < 3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(1, 2), (1, 3), (1, 3), (2, 1), (2, 3), (2, 3), (2, 1)]
    assert all(0 < r["score"] <= 1 + 1e-15 for r in got)
    groups = {tuple(r) for r in near_duplicates(frame).collect()}
    assert {(r[0], r[2]) for r in groups} >= {(2, 1), (3, 3)}


@pytest.mark.parametrize("size", [200, 1500])
def test_recall_without_comparing_all(size):
    # Vectors without any structure are the hardest to search.
    vectors = np.random.default_rng(size).normal(size=(size, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits, seen = 0, []
    for q, found, _ in PrefixForest(vectors).search(vectors[:100]):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len(set(found) & set(np.argsort(-cosine)[:5]))
        seen.append(len(found) / size)
    assert hits >= 0.9 * 500 and np.mean(seen) < 0.8
