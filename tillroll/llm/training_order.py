"""Token sequences written in the order a training run reads them.

Each input task joins its documents' token ids, with an end-of-text id after each,
and cuts the stream into sequences of fixed length; the last is filled up with
end-of-text ids. A keyed Feistel permutation with cycle-walking gives every
sequence its global slot, so one key fixes the order of any number of sequences
and no shuffled index is kept. Slots are written as shards of equal numbers of
records, each record of the same size: a reader that stopped at a slot goes on at
that slot's byte.

A record is ``length`` ids of 16 bits (little-endian) and the end mark 0x0A00.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.packing import END_OF_TEXT
from tillroll.llm.text_arrays import mix, text_values
from tillroll.llm.token_ids import TokenizerFile
from tillroll.session import scratch_path

END_MARK = 0x0A00
ROUNDS = 6


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``size`` - 1 sends each index."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        return left << half | right

    found = once(index.astype(np.uint64))
    while (outside := found >= size).any():
        found[outside] = once(found[outside])
    return found.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: TokenizerFile, length: int) -> DataFrame:
    """Sequences of ``length`` ids by task (``part``) and number there (``nth``), with the documents they hold.

    ``tokens`` is compressed, as each sequence is written and moved once before it is stored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, nth, waiting, inside = tokenizer.encoder(), TaskContext.get().partitionId(), 0, b"", []
        stop = np.array([END_OF_TEXT], "<u2").tobytes()
        if encoder.library.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has ids above 65,535, which records can't hold")

        def packed(tokens: bytes) -> bytes:
            return pa.compress(tokens, "zstd", asbytes=True)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["part", "nth", "tokens", "doc_ids"])

        for given in batches:
            rows = []
            for at, ids in zip(given.column(0).to_pylist(), encoder.encode(text_values(given.column(1))), strict=True):
                own, low = np.frombuffer(ids, "<u4").astype("<u2").tobytes() + stop, 0
                while low < len(own):
                    taken = own[low : low + 2 * length - len(waiting)]
                    waiting, low = waiting + taken, low + len(taken)
                    inside.append(at)
                    if len(waiting) == 2 * length:
                        rows.append((part, nth, packed(waiting), inside))
                        nth, waiting, inside = nth + 1, b"", []
            if rows:
                yield batch(rows)
        if waiting:
            yield batch([(part, nth, packed(waiting + stop * (length - len(waiting) // 2)), inside)])

    return docs.select("doc_id", "text").mapInArrow(cut, "part long, nth long, tokens binary, doc_ids array<long>")


def training_slot(first: dict[int, int], size: int, key: int) -> Column:
    """Slot of the sequence that is ``nth`` of its ``part``; ``first`` is the number of sequences before each part."""
    parts = np.array(sorted(first), np.int64)
    before = np.array([first[x] for x in parts.tolist()], np.int64)

    @F.arrow_udf("long")
    def slot(part: pa.Array, nth: pa.Array) -> pa.Array:
        index = before[np.searchsorted(parts, part.to_numpy())] + nth.to_numpy()
        return pa.array(permuted(index, size, key))

    return slot("part", "nth")


def stored_record(tokens: str, length: int) -> Column:
    """A record without its last byte, the line end that the text writer adds."""

    @F.arrow_udf("binary")
    def record(column: pa.Array) -> pa.Array:
        return pa.array([pa.decompress(x.as_buffer(), 2 * length, "zstd", asbytes=True) + b"\0" for x in column], pa.binary())

    return record(tokens).cast("string")


def read_records(shard: bytes, length: int, first: int = 0) -> np.ndarray:
    """Sequences of a shard's content from record ``first`` on, one a row."""
    records = np.frombuffer(shard, "<u2", offset=first * 2 * (length + 1)).reshape(-1, length + 1)
    if not (records[:, -1] == END_MARK).all():
        raise ValueError(f"not a shard of sequences of {length} tokens")
    return records[:, :-1]


def write_training_order(docs: DataFrame, out_dir: str, tokenizer_path: str | None = None, length: int = 2048, shard_records: int = 4096, key: int = 20) -> DataFrame:
    """Write all documents' tokens as shards under ``out_dir`` and return where each sequence is.

    Shard k is the one file in ``shard=k`` and holds the slots from k * ``shard_records`` on.
    Returns slot, shard, record (number in the shard) and the ids of the documents in each
    sequence. An empty table writes nothing; NULL texts are an end-of-text id. The tokenizer's
    ids must be below 65,536; its file defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = scratch_path(spark, "sequences")
    token_sequences(docs, tokenizer, length).write.parquet(path)
    cut = spark.read.schema("part long, nth long, tokens binary, doc_ids array<long>").parquet(path)

    first, size = {}, 0
    for row in sorted(cut.groupBy("part").count().collect()):
        first[row["part"]], size = size, size + row["count"]
    placed = cut.withColumn("slot", training_slot(first, size, key)).withColumn("shard", F.expr(f"slot div {shard_records}"))
    shards = -(-size // shard_records)
    if shards:
        dealt = placed.select("shard", "slot", "tokens").repartitionById(shards, F.col("shard").cast("int"))
        records = dealt.select("shard", "slot", stored_record("tokens", length).alias("record")).sortWithinPartitions("shard", "slot")
        records.select("shard", "record").write.partitionBy("shard").option("lineSep", "\n").text(out_dir)
    return placed.select("slot", "shard", (F.col("slot") % shard_records).alias("record"), "doc_ids")


def documents_in_training_order(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document in training order; by default under the shared scratch folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return write_training_order(docs, out_dir or scratch_path(spark, "training-order"))
