import os

import pytest

from newsrank.plans import cooccurrence
from newsrank.sources.tables import read_records
from tests.records import record, records_df


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pruned_pairs_equal_all_pairs(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    recs = read_records(spark, path)
    full = cooccurrence.co_mentions_daily(recs, probe=None)
    pruned = cooccurrence.co_mentions_daily(recs)
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0


def test_pruning_with_small_probe_and_ties(spark):
    # Made-up names; day 1 has a clear top pair, day 2 only ties of one.
    rows = [record(str(i), "20240201000000", "A,1;B,2;C,3;Rare%d,4" % i) for i in range(4)]
    rows += [record("x", "20240201000000", "A,1;D,2")]
    rows += [record(f"t{i}", "20240202000000", f"P{i},1;Q{i},2") for i in range(12)]
    rows += [record("n", None, "A,1;B,2")]
    df = records_df(spark, rows)
    for k in (1, 3, 10):
        full = {tuple(r) for r in cooccurrence.co_mentions_daily(df, k=k, probe=None).collect()}
        for probe in (1, 2, 50):
            assert {tuple(r) for r in cooccurrence.co_mentions_daily(df, k=k, probe=probe).collect()} == full
