import os
import random
import re
from fractions import Fraction

import pytest

from newsrank import jobs
from newsrank.plans.similarity import _rarest_first, candidate_pairs, record_name_lists, reprinted_articles, similar_lists
from newsrank.sources.tables import read_records
from tests.records import record, records_df


def expected(rows):
    """The most similar earlier record of each, by comparing all pairs."""
    lists = {}
    for rid, names in rows:
        if names is not None:
            pieces = re.sub(",[0-9]+", "", names).split(";")
            lists.setdefault(rid, set()).update(n for n in pieces if n and "Category" not in n)
    lists = {rid: names for rid, names in lists.items() if len(names) >= 3}
    out = set()
    for rid, names in lists.items():
        best = None
        for other, found in lists.items():
            if other < rid and (shared := len(names & found)):
                key = (-Fraction(shared, len(names | found)), other, shared)
                best = key if best is None or key < best else best
        if best and best[0] <= -Fraction(1, 2):
            out.add((rid, best[1], best[2], round(float(-best[0]), 12)))
    return out


def found(df):
    rows = [(r["GKGRECORDID"], r["original"], r["shared"], round(r["similarity"], 12)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_originals_as_by_comparing_all(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    rows = read_records(spark, folder).select("GKGRECORDID", "AllNames").collect()
    assert found(jobs.reprinted_articles(spark, folder)) == expected(rows) != set()


def test_made_up_lists_with_ties_and_copies(spark):
    rng = random.Random(2)
    names = [f"N{i}" for i in range(14)]
    rows = [(f"{rng.randrange(10**6)}-{i}", ";".join(f"{n},{k}" for k, n in enumerate(rng.choices(names[: rng.randint(4, 14)], k=rng.randint(1, 9))))) for i in range(300)]
    rows += [(rid, "Extra,1;;CategoryX,2") for rid, _ in rows[:20]] + [("0", None), ("1", "")]
    records = records_df(spark, [record(rid, "20240201000000", n) for rid, n in rows])
    assert found(reprinted_articles(records)) == expected(rows) != set()
    assert reprinted_articles(records.limit(0)).count() == 0


def test_lists_meet_by_rare_names_only(spark):
    # Every article mentions the same hot name; none shares anything else.
    rows = [record(str(i), "20240201000000", f"Hot,1;a{i},2;b{i},3;c{i},4") for i in range(2000)]
    lists = record_name_lists(records_df(spark, rows))
    assert lists.count() == 2000
    coded = lists.selectExpr("GKGRECORDID as first", "int(GKGRECORDID) as list", "reverse(names) as names", "size(names) as size")
    pairs = similar_lists(coded)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and pairs.count() == 0


def test_lists_that_share_a_name_by_chance_are_not_compared(spark):
    rng = random.Random(5)
    lists = [(i, f"r{i:03d}", rng.sample([f"N{k}" for k in range(80)], 8)) for i in range(200)]
    coded = _rarest_first(spark.createDataFrame(lists, "list long, first string, names array<string>"))
    alike = sum(3 * len(set(a[2]) & set(b[2])) >= 16 for a in lists for b in lists if a[0] < b[0])
    assert alike <= candidate_pairs(coded).count() < alike + 20
