"""Stable placement of records on shards by a permutation-filled table.

Every shard has its own preference order over the slots of a table with a
prime number of slots. The shards take turns, each claiming its next free
slot, until the table is full: shares differ by one slot at most, and adding
or removing a shard moves little more than that shard's share. A record's key
hashes to a slot, and a broadcast of the table gives its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Prime, and about a thousand times the number of shards it suits.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index in ``shards`` that owns each slot. ``slots`` must be prime;
    names must differ and be fewer than the slots."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, at least one and at most one per slot")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start, skip = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1
        steps.append([start, skip])
    table, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            while table[step[0]] >= 0:
                step[0] = (step[0] + step[1]) % slots
            table[step[0]] = shard
            free -= 1
            if not free:
                break
    return table


def with_shard(df: DataFrame, key: Column, shards: Sequence[str], out: str = "shard", slots: int = SLOTS) -> DataFrame:
    """Add the name of each row's shard as column ``out`` (replacing one of
    that name). Rows with equal keys share a shard; a null key is a key too.
    The broadcast holds one row for each slot, whatever the size of ``df``."""
    rows = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = df.sparkSession.createDataFrame(rows, "_slot long, _shard string")
    columns = [F.col(f"`{c}`") for c in df.columns if c != out]
    placed = df.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    return placed.join(F.broadcast(table), "_slot").select(*columns, F.col("_shard").alias(out))
