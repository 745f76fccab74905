"""Fixed folds, bounded samples of rows to fit classifiers on, and joins of texts with short lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BROADCAST_ROWS = 1_000_000


def join_list(texts: DataFrame, listed: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join texts with narrow rows. Up to a million of those go to all tasks, so texts stay where they are; else both move."""
    return texts.join(F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed, on, how)


def fold(key: str, folds: int) -> Column:
    """The fold a row belongs to, by the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def sample_rows(docs: DataFrame, wanted: DataFrame, key: str, size: int) -> DataFrame:
    """Rows of ``docs`` for at most ``size`` keys of ``wanted``, with the other columns of ``wanted``.

    The keys are those with the lowest hashes, so the choice doesn't depend on
    partitioning. Only this bounded list of keys is broadcast; texts don't move.
    """
    chosen = wanted.orderBy(F.xxhash64(key), key).limit(size)
    return docs.join(F.broadcast(chosen), key)
