import random

from pyspark.sql import functions as F

from newsrank.operators.ordering import global_position
from newsrank.operators.ranking import rank_all, top_exact, top_with_ties
from newsrank.plans.names import top_lists

TIE_COUNTS = [12, 12, 10, 9, 8, 7, 6, 5, 4, 3, 3, 3, 1]


def tie_day(spark, day="20150218"):
    rows = [(day, f"N{i + 1:02d}", c) for i, c in enumerate(TIE_COUNTS)]
    return spark.createDataFrame(rows, "day string, name string, count bigint")


def test_ties_kept_and_cut(spark):
    df = tie_day(spark).unionByName(tie_day(spark, None))
    ties = top_with_ties(df, ["day"], "count", 10)
    assert ties.where(F.col("day").isNotNull()).count() == 12
    assert ties.where(F.col("day").isNull()).count() == 12
    ranks = sorted(r["rank"] for r in ties.where(F.col("day").isNotNull()).collect())
    assert ranks == [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10, 10]
    exact = top_exact(df, ["day"], ["name"], "count", 10).where(F.col("day").isNotNull())
    got = sorted((r["rank"], r["name"]) for r in exact.collect())
    assert got == [(i + 1, f"N{i + 1:02d}") for i in range(10)]


def test_exact_is_within_ties(spark):
    rng = random.Random(7)
    rows = [(f"d{rng.randrange(5)}", f"n{rng.randrange(40)}", rng.randrange(1, 6)) for _ in range(300)]
    df = spark.createDataFrame(rows, "day string, name string, count bigint").dropDuplicates(["day", "name"])
    ties = {(r["day"], r["name"]) for r in top_with_ties(df, ["day"], "count", 5).collect()}
    exact = {(r["day"], r["name"]) for r in top_exact(df, ["day"], ["name"], "count", 5).collect()}
    assert exact <= ties


def test_rank_all_matches_window_rank(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), f"n{i}", rng.randrange(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "day string, name string, count bigint")
    got = {(r["day"], r["name"]): r["rank"] for r in rank_all(df, ["day"]).collect()}
    for day in ["a", "b", None]:
        items = [(n, c) for d, n, c in rows if d == day]
        for n, c in items:
            assert got[(day, n)] == 1 + sum(1 for _, c2 in items if c2 > c)


def test_global_position_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["20240101", "20240102", None]), f"n{i:03d}", rng.randrange(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "day string, name string, count bigint").repartition(5)
    order = [F.col("count").desc(), F.col("day").asc_nulls_last(), F.col("name").asc()]
    got = {(r["day"], r["name"]): r["pos"] for r in global_position(df, order).collect()}
    expect = sorted(rows, key=lambda r: (-r[2], r[0] is None, r[0] or "", r[1]))
    assert sorted(got.values()) == list(range(1, len(rows) + 1))
    for pos, (day, name, _) in enumerate(expect, 1):
        assert got[(day, name)] == pos


def test_top_lists_order(spark):
    ranked = top_exact(tie_day(spark), ["day"], ["name"], "count", 10)
    lst = top_lists(ranked).first()["top_names"]
    assert [x["name"] for x in lst] == [f"N{i + 1:02d}" for i in range(10)]
    assert [x["count"] for x in lst] == TIE_COUNTS[:10]
