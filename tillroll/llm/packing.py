"""Packing token pieces into as few fixed-length sequences as possible.

Only the histogram of piece lengths decides how to pack. A linear program over
configurations (multisets of lengths that fit a sequence) is solved by
multiplicative weights: each step prices lengths by how little they are covered,
finds the most valuable configuration with a knapsack table and uses it more.
The solution is rounded down; what it leaves is packed by repeated best fit. Each
piece then finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import text_values
from tillroll.llm.token_ids import TokenizerFile
from tillroll.session import scratch_path

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0


def most_valuable(values: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths within ``capacity`` of the highest total value; ``values[l]`` is that of length l."""
    lengths = np.flatnonzero(values > 0)
    worth = values[lengths]
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            total = best[room - lengths[:n]] + worth[:n]
            k = int(total.argmax())
            if total[k] > best[room]:
                best[room], choice[room] = total[k], lengths[k]
    found: Counter = Counter()
    while room > 0:
        if choice[room]:
            found[int(choice[room])] += 1
            room -= int(choice[room])
        else:
            room -= 1
    return found


def solve_configurations(counts: np.ndarray, capacity: int, steps: int = 150, rate: float = 4.0) -> list[tuple[Counter, float]]:
    """Configurations and how often to use each, as a fractional cover of ``counts`` by length."""
    wanted = np.maximum(counts, 1).astype(float)
    covered = np.zeros(len(counts))
    used: dict[tuple, float] = {}
    for _ in range(steps):
        open_lengths = (counts > 0) & (covered < counts)
        if not open_lengths.any():
            break
        values = np.where(open_lengths, np.arange(len(counts)) * np.exp(-rate * covered / wanted), 0.0)
        found = most_valuable(values, capacity)
        amount = max(1.0, min((counts[x] - covered[x]) / n for x, n in found.items()))
        for x, n in found.items():
            covered[x] += amount * n
        key = tuple(sorted(found.items()))
        used[key] = used.get(key, 0.0) + amount
    return [(Counter(dict(key)), amount) for key, amount in used.items()]


def best_fit(left: np.ndarray, capacity: int) -> Counter:
    """One sequence from what is ``left``: the longest piece, then each time the longest that still fits."""
    found: Counter = Counter()
    lengths, room = np.flatnonzero(left), capacity
    while (k := int(np.searchsorted(lengths, room, "right"))) > 0:
        longest = int(lengths[k - 1])
        times = min(room // longest, int(left[longest]) - found[longest])
        found[longest] += times
        room -= times * longest
        lengths = lengths[: k - 1]
    return found


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Configurations with whole numbers of uses that hold every piece of ``counts`` exactly once."""
    left, plan = counts.astype(np.int64), []

    def use(found: Counter, times: int) -> None:
        if times > 0:
            plan.append((found, times))
            for x, n in found.items():
                left[x] -= n * times

    for found, amount in solve_configurations(counts, capacity):
        use(found, min(int(amount), *(int(left[x]) // n for x, n in found.items())))
    while left.any():
        found = best_fit(left, capacity)
        use(found, min(int(left[x]) // n for x, n in found.items()))
    return plan


@dataclass
class Places:
    """Blocks of pieces of one length by rank, and where the pieces of a block go."""

    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


RANKS = 1 << 44


def places_of(plan: list[tuple[Counter, int]]) -> Places:
    rank, rows, sequence = Counter(), [], 0
    for found, times in plan:
        offset = 0
        for length, each in found.items():
            rows.append((length * RANKS + rank[length], sequence, each, offset))
            rank[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Places(*table.T)


def piece_place(places: Places, length: str, rank: str) -> Column:
    """Struct of the sequence of a piece and its offset there."""

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size = lengths.to_numpy(zero_copy_only=False).astype(np.int64)
        key = size * RANKS + ranks.to_numpy(zero_copy_only=False)
        block = np.searchsorted(places.first, key, "right") - 1
        nth = key - places.first[block]
        each = places.each[block]
        return pa.StructArray.from_arrays(
            [pa.array(places.sequence[block] + nth // each), pa.array(places.offset[block] + nth % each * size)], ["sequence_id", "offset"]
        )

    return place(length, rank)


def rank_by_length(pieces: DataFrame, order: list[str], buckets: int) -> DataFrame:
    """Adds ``rank``, from 0 among the pieces of a length. Pieces are dealt over ``buckets``, so a common length has many tasks."""
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = dealt.groupBy("length", "_bucket").count().select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1
    return dealt.withColumn("_within", within).join(counted, ["length", "_bucket"]).withColumn("rank", F.col("_before") + F.col("_within")).drop("_bucket", "_before", "_within")


def token_pieces(tokenizer: TokenizerFile, text: str, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Array of a text's pieces: length and CRC-32 of the ids. The ids end with an end-of-text id."""

    @F.arrow_udf("array<struct<length: long, ids_crc32: long>>")
    def cut(column: pa.Array) -> pa.Array:
        sizes, lengths, sums = [0], [], []
        for ids in tokenizer.encoder().encode(text_values(column)):
            ids += END_OF_TEXT.to_bytes(4, "little")
            for low in range(0, len(ids), 4 * capacity):
                piece = ids[low : low + 4 * capacity]
                lengths.append(len(piece) // 4)
                sums.append(zlib.crc32(piece))
            sizes.append(len(lengths))
        rows = pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)

    return cut(text)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the documents into pieces of at most ``capacity`` tokens and place each piece in a sequence.

    Needs ``doc_id`` and ``text``; a NULL text is a piece of the end-of-text id
    alone, and repeated rows are packed each for itself. Pieces are written once
    to the shared scratch folder, then counted and placed from there.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    cut = docs.select("doc_id", F.posexplode(token_pieces(tokenizer, "text", capacity)).alias("piece", "cut"))
    path = scratch_path(spark, "pieces")
    cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "cut.*").write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = places_of(plan_sequences(counts, capacity))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = rank_by_length(pieces, ["doc_id", "piece", "ids_crc32"], buckets)
    return ranked.withColumn("_place", piece_place(places, "length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
