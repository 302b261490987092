"""The most frequent keys of a large table, few enough for every task.

A few keys, such as common words, make up most rows of a corpus. Looking these
up in memory keeps them out of shuffles, where they would fill single tasks;
the many rare keys are left to a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most keys that go to the driver and into every task.
KEYS = 1 << 17


@dataclass(frozen=True)
class FrequentKeys:
    """Keys in ascending order with the values of their rows."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is among them, and its value (0 if not)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), self.values.dtype)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, np.where(known, self.values[at], 0)


def frequent_keys(table: DataFrame, key: str, count: str, most: int = KEYS) -> FrequentKeys:
    """The keys with the highest counts, ``most`` at most. Counts are taken in
    steps of about a tenth: a step that would exceed the limit stays out as a
    whole, so no key left out is much more frequent than one that is in."""
    step = F.floor(F.log2(F.col(count)) * 8)
    sizes = table.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    least, taken = None, 0
    for row in sorted(sizes, key=lambda r: -r.step):
        taken += row.n
        if taken > most:
            break
        least = row.step
    chosen = table.where(step >= least if least is not None else F.lit(False))
    found = chosen.select(F.col(key).cast("long"), F.col(count).cast("long")).toArrow()
    keys, values = (column.to_numpy() for column in found.columns)
    order = np.argsort(keys)
    return FrequentKeys(keys[order], values[order])
