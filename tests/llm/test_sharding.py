import numpy as np
import pytest

from newsrank.llm.sharding import place, slot_table, write_shards

NAMES = [f"n{i}" for i in range(20)]


def test_shards_own_equal_parts():
    counts = np.bincount(slot_table(NAMES, 2003))
    assert counts.max() - counts.min() <= 1


def test_a_lost_shard_moves_few_other_slots():
    before, after = slot_table(NAMES, 65537), slot_table(NAMES[:-1], 65537)
    stayed = before < 19
    assert (before[stayed] == after[stayed]).mean() > 0.9


def test_tables_that_cannot_work_are_refused():
    for names, size in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            slot_table(names, size)


def test_every_row_gets_one_shard(odd_docs, no_docs, odd_rows, scratch, spark):
    placed = place(odd_docs.withColumnRenamed("kept", "shard"), ["doc_id"], NAMES)
    rows = placed.select("doc_id", "shard").collect()
    assert len(rows) == len(odd_rows)
    assert {r["shard"] for r in rows} <= set(NAMES)
    assert len({r["shard"] for r in rows if r["doc_id"] == 20}) == 1
    assert place(no_docs, ["doc_id"], NAMES).count() == 0
    write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(odd_rows)
