"""Repeatable draws: a document's place in [0, 1) follows from its key and a seed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(key: str, seed: int | Column = 0) -> Column:
    """A number in [0, 1), spread evenly over keys and fixed for (key, seed)."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(F.col(key).cast("string"), seed), F.lit(1 << 40)) / float(1 << 40)


def fold(key: str, folds: int) -> Column:
    """The fold, from 0, of a key: the CRC-32 of its text modulo `folds`."""
    return F.crc32(F.col(key).cast("string")) % folds
