"""Consistent placement of rows on shards with a permutation-filled table.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns, each claiming the best slot on its list that
is still free, until the table is full.  All shards then own almost equally
many slots, and adding or removing one shard moves few of the others' slots.
A row's key hashes to a slot, so its shard is one lookup away.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """Index into ``shards`` for each of ``size`` slots.

    ``size`` must be prime, so that stepping through it by any stride visits
    every slot; it should be at least a hundred times the number of shards.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one is needed")
    if not is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime of at least the number of shards")
    at = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    stride = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    owner = np.full(size, -1, "int32")
    turn = 0
    for _ in range(size):
        slot = at[turn]
        while owner[slot] >= 0:
            slot = (slot + stride[turn]) % size
        owner[slot] = turn
        at[turn] = slot
        turn = (turn + 1) % len(shards)
    return owner


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` added (replacing such columns).

    Equal keys share a shard, so a key should be as fine as a document id;
    rows whose keys are all NULL share one too.  The lookup table has ``size``
    rows whatever the input, which bounds the broadcast.
    """
    owner = slot_table(shards, size)
    table = pd.DataFrame({"slot": np.arange(size), "shard": np.asarray(shards, dtype=object)[owner]})
    lookup = rows.sparkSession.createDataFrame(table, "slot bigint, shard string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(size))
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(lookup), "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard; Spark deals a large shard out to several
    tasks and files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
