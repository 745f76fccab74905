"""Removing text that stands elsewhere too: every byte covered by a long repeated string.

A string of ``width`` bytes is known by its anchor, the place in it where a hash of
a few bytes is lowest; equal strings have their anchors at the same distance. So
each text falls into spans of strings with one anchor, and only spans whose anchors
hold the same bytes can share a string:

1. Spans equal as a whole repeat as a whole; that settles the inside of copied passages.
2. Spans that share an anchor but differ, at the ends of copied passages, meet in
   blocks, one of each kind. In the suffix array of a block, whose letters are the
   8-byte words counted from the anchors, equal strings lie side by side.
3. An anchor whose spans fill more than a block has its strings compared across blocks by
   hash, in many groups, so an anchor with any number of spans needs no task of its own.

Texts are UTF-8 bytes, NULL is the empty text, and copies of a whole text are told
by its digest. Rows that repeat a key, or have none, with other text are texts of
their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.suffix_array import suffix_array
from tillroll.llm.text_arrays import SpanHasher, text_slices
from tillroll.session import scratch_path

WIDTH = 200
ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 20
# Strings that blocks have to tell each other are dealt to so many groups; a power of two.
STRING_PARTS = 256


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive keys."""
    n = len(keys) - width + 1
    blocks = np.pad(keys, (0, -len(keys) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_spans(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first byte, number of strings, distance to the anchor, anchor hash and span hash of every span."""
    for part in text_slices(column):
        n = len(part.data)
        if n < width:
            continue
        hasher = SpanHasher(part.data)
        at = np.arange(n - ANCHOR_BYTES + 1)
        grams = hasher(at, at + ANCHOR_BYTES)
        mask = np.uint64((1 << n.bit_length()) - 1)
        anchor = (_lowest(grams & ~mask | at.astype(np.uint64), width - ANCHOR_BYTES + 1) & mask).astype(np.int64)
        ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
        starts = np.flatnonzero(np.arange(n - width + 1) + width <= ends[: n - width + 1])
        if not len(starts):
            continue
        cuts = np.flatnonzero((np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0)) + 1
        first = starts[np.concatenate([[0], cuts])]
        count = np.diff(np.concatenate([[0], cuts, [len(starts)]]))
        row = np.searchsorted(part.offsets, first, "right") - 1
        spans = hasher(first, first + count + width - 1) + (anchor[first] - first).astype(np.uint64)
        yield part.first + row, first - part.offsets[row], count, anchor[first] - first, grams[anchor[first]].view(np.int64), spans.view(np.int64)


def text_spans(docs: DataFrame, width: int) -> DataFrame:
    """Spans of all texts (node, part, text, digest); a task lists those of equal texts once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[bytes] = set()
        for batch in batches:
            fresh = []
            for digest in batch.column(3).to_pylist():
                fresh.append(digest not in listed)
                listed.add(digest)
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            for row, *numbers in anchored_spans(batch.column(2), width):
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, numbers)], names)

    names = ["node", "part", "first", "strings", "distance", "anchor", "span"]
    kind = docs.schema["node"].dataType.simpleString()
    return docs.select("node", "part", "text", "digest").mapInArrow(cut, f"node {kind}, part long, " + ", ".join(f"{x} long" for x in names[2:]))


def _words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte lowest."""
    found = np.zeros(len(at), np.uint64)
    for k in range(8):
        found |= data[at + k].astype(np.uint64) << np.uint64(8 * k)
    return found


def repeated_strings(texts: list[bytes], counts: np.ndarray, distances: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of a block are in it more than once.

    Strings start at the first ``counts[i]`` bytes of each text; ``distances[i]`` is how
    far its anchor is from its start. Returns the joined texts, the strings' places there
    and whether each is repeated. ``width`` must be a multiple of 8.
    """
    sizes = np.array([len(x) for x in texts])
    data = np.frombuffer(bytes(8) + b"".join(texts) + bytes(width + 8), np.uint8)
    begins = 8 + np.cumsum(sizes) - sizes
    shift = distances % 8
    words = (sizes - shift) // 8
    nth = np.arange((words + 1).sum()) - np.repeat(np.cumsum(words + 1) - words - 1, words + 1)
    text = np.repeat(np.arange(len(texts)), words + 1)
    place = (begins + shift)[text] + 8 * nth
    letters = np.unique(_words_at(data, place), return_inverse=True)[1] + 1
    letters[nth == words[text]] = 0

    # Suffixes with all but one of a string's words in common form a class.
    order, common = suffix_array(letters), width // 8 - 1
    near = np.flatnonzero(np.maximum(order[:-1], order[1:]) + common <= len(letters))
    for k in range(common):
        a, b = letters[order[near] + k], letters[order[near + 1] + k]
        near = near[(a == b) & (a > 0)]
    alike = np.zeros(len(order) + 1, bool)
    alike[near + 1] = True
    kept = alike[:-1] | alike[1:]
    kind, at = np.cumsum(~alike[:-1])[kept], order[kept]

    # The other eight bytes of a string lie before and after them.
    repeated = np.zeros(len(data), bool)
    before, after = _words_at(data, place[at] - 8), _words_at(data, place[at] + 8 * common)
    for ahead in range(8):
        rest = after << np.uint64(8 * ahead)
        key = rest | before >> np.uint64(64 - 8 * ahead) if ahead else rest
        start = place[at] - ahead
        valid = np.flatnonzero((start >= begins[text[at]]) & (start < (begins + counts)[text[at]]))
        valid = valid[np.lexsort((key[valid], kind[valid]))]
        equal = np.flatnonzero((key[valid[1:]] == key[valid[:-1]]) & (kind[valid[1:]] == kind[valid[:-1]]))
        repeated[start[valid[equal]]] = repeated[start[valid[equal + 1]]] = True
    places = np.repeat(begins, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return data, places, repeated[places]


def compare_blocks(spans: DataFrame, width: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For spans sorted by anchor: runs of repeated strings in each block.

    An anchor is cut between blocks only if its spans alone fill one. Each block then lists its
    strings once by hash: rows without a span, with the strings dealt to ``part`` by their hash.
    """
    runs_kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
    fields = ["in_span", "low", "string"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size, earlier = 0, None

        def settle(rows: list[tuple], cut: bool) -> Iterator[pa.RecordBatch]:
            anchors, kinds, texts, counts, distances = zip(*rows)
            data, places, found = repeated_strings(list(texts), np.array(counts), np.array(distances), width)
            ends = np.cumsum(counts)
            runs = []
            for low, high in zip([0, *ends.tolist()], ends.tolist()):
                edge = np.diff(np.concatenate([[0], found[low:high], [0]]).astype(np.int8))
                runs.append([{"low": a, "high": b} for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())])
            n = len(rows)
            columns = [pa.array(anchors, pa.int64()), pa.array(kinds, pa.int64()), pa.array(runs, runs_kind), pa.nulls(n, pa.int64())]
            names = ["anchor", "span", "runs", "part", "others"]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, others_kind)], names)

            for anchor in {earlier, anchors[-1] if cut else None} & set(anchors):
                first = anchors.index(anchor)
                begin = int(ends[first] - counts[first])
                own = places[begin : int(ends[first + anchors.count(anchor) - 1])]
                strings, at = np.unique(SpanHasher(data)(own, own + width).view(np.int64), return_index=True)
                row = np.searchsorted(ends, at + begin, "right")
                part = strings & (STRING_PARTS - 1)
                order = np.argsort(part, kind="stable")
                low = at + begin - (ends - np.array(counts))[row]
                listed = pa.StructArray.from_arrays([pa.array(x[order]) for x in (np.array(kinds)[row], low, strings)], fields)
                parts, starts = np.unique(part[order], return_index=True)
                others = pa.ListArray.from_arrays(pa.array([*starts.tolist(), len(order)], pa.int32()), listed)
                n = len(parts)
                columns = [pa.array([anchor] * n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, runs_kind), pa.array(parts)]
                yield pa.RecordBatch.from_arrays([*columns, others.cast(others_kind)], names)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(row)
                size += len(row[2])
                if size >= block_bytes:
                    whole = next((i for i, x in enumerate(waiting) if x[0] == row[0]))
                    yield from settle(waiting[: whole or None], not whole)
                    earlier = None if whole else row[0]
                    waiting = waiting[whole:] if whole else []
                    size = sum(len(x[2]) for x in waiting)
        if waiting:
            yield from settle(waiting, False)

    others_kind = pa.list_(pa.struct([(x, pa.int64()) for x in fields]))
    kinds = "runs array<struct<low: long, high: long>>, part long, others array<struct<in_span: long, low: long, string: long>>"
    return spans.mapInArrow(compare, f"anchor long, span long, {kinds}")


def strings_across_blocks(blocks: DataFrame) -> DataFrame:
    """(anchor, span, low, high): strings that several blocks list for an anchor."""

    def find(rows: pa.Table) -> pa.Table:
        listed = pa.concat_arrays([x.flatten() for x in rows["others"].chunks])
        span, low, string = (listed.field(i).to_numpy() for i in range(3))
        _, kind, times = np.unique(string, return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[kind] > 1)
        anchor = np.full(len(at), rows["anchor"][0].as_py(), np.int64)
        return pa.table({"anchor": anchor, "span": span[at], "low": low[at], "high": low[at] + 1})

    listed = blocks.where("part is not null").select("anchor", "part", "others")
    return listed.groupBy("anchor", "part").applyInArrow(find, "anchor long, span long, low long, high long")


def _with_found(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with what was ``found`` for their node and part, also where the node is NULL."""
    found = found.withColumnsRenamed({"node": "_node", "part": "_part"})
    return texts.join(found, F.col("node").eqNullSafe(F.col("_node")) & (F.col("part") == F.col("_part")), how).drop("_node", "_part")


def _cut_spans(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The bytes of the spans listed in ``wanted``, which has the pieces of each text."""
    kind = pa.struct([("anchor", pa.int64()), ("span", pa.int64()), ("bytes", pa.binary()), ("strings", pa.int64()), ("distance", pa.int64())])

    @F.arrow_udf("array<struct<anchor: long, span: long, bytes: binary, strings: long, distance: long>>")
    def cut(column: pa.Array, pieces: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(column, pieces.to_pylist()):
            data = value.as_buffer().to_pybytes()
            rows.append([{**x, "bytes": data[x["first"] : x["first"] + x["strings"] + width - 1]} for x in own])
        return pa.array(rows, pa.list_(kind))

    pieces = wanted.groupBy("node", "part").agg(F.collect_list(F.struct("anchor", "span", "first", "strings", "distance")).alias("pieces"))
    return _with_found(texts, pieces).select(F.explode(cut("text", "pieces")).alias("piece")).select("piece.*")


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, keep: Sequence[str] = ()) -> DataFrame:
    """(key, text, ranges): for every row, the byte ranges (low, high) that repeated strings cover; NULL without any.

    The columns in ``keep`` stay with their rows, before ``ranges``. Ranges may overlap. Spans and block results are kept in the shared scratch folder.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "repeated-text")
    texts = docs.select(F.col(key).alias("node"), F.coalesce(text, F.lit("")).alias("text"), *keep)
    # Many rows can lack a key, so their texts are told apart by a longer hash.
    texts = texts.withColumn("part", F.when(F.col("node").isNull(), F.xxhash64("text")).otherwise(F.crc32("text")))

    line = Window.partitionBy("anchor").orderBy("span", "node", "part", "first")
    spans = text_spans(texts.withColumn("digest", F.unhex(F.sha2("text", 256))), width)
    spans = spans.withColumns({"before": F.lag("span").over(line), "after": F.lead("span").over(line)}).where("before is not null or after is not null")
    one, more = ~F.col("span").eqNullSafe(F.col("before")), F.col("span").eqNullSafe(F.col("after"))
    spans.withColumns({"one": one, "whole": ~one | more}).drop("before", "after").write.parquet(f"{path}/spans")
    spans = spark.read.parquet(f"{path}/spans")

    # One span of each kind, for anchors that have several kinds and one that is not settled.
    kinds = spans.groupBy("anchor").agg(F.count_if("one").alias("kinds"), F.every("whole").alias("settled")).where("kinds > 1 and not settled")
    cut = _cut_spans(texts, spans.where("one").join(kinds.select("anchor"), "anchor"), width)
    compare_blocks(cut.repartition("anchor").sortWithinPartitions("anchor", "span"), width).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    runs = blocks.where("part is null").select("anchor", "span", F.inline("runs")).union(strings_across_blocks(blocks))

    ends = F.col("first") + F.col("high") + width - 1
    parts = spans.where("not whole").join(runs, ["anchor", "span"]).select("node", "part", (F.col("first") + F.col("low")).alias("low"), ends.alias("high"))
    wholes = spans.where("whole").select("node", "part", F.col("first").alias("low"), (F.col("first") + F.col("strings") + width - 1).alias("high"))
    digests = texts.select("node", "part", F.octet_length("text").cast("long").alias("bytes"), F.sha2("text", 256).alias("digest")).where(F.col("bytes") >= width)
    copies = digests.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    copied = digests.join(copies, "digest").select("node", "part", F.lit(0).cast("long").alias("low"), F.col("bytes").alias("high"))
    ranges = parts.union(wholes).union(copied).groupBy("node", "part").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return _with_found(texts, ranges, "left").select(F.col("node").alias(key), F.col("text").alias(text), *keep, "ranges")


def _kept(data: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many runs were removed."""
    kept, at, runs = [], 0, 0
    for low, high in sorted((x["low"], x["high"]) for x in ranges or ()):
        if low > at or not runs:
            kept.append(data[at:low])
            runs += 1
        at = max(at, high)
    return b"".join([*kept, data[at:]]), runs


def removal_summary(text: str, ranges: str) -> Column:
    """Struct of a text's bytes, removed bytes and runs, and the digest of what is left."""

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def summary(column: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(column, removed.to_pylist()):
            data = value.as_buffer().to_pybytes()
            kept, runs = _kept(data, own)
            rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return summary(text, ranges)


def text_without(text: str, ranges: str) -> Column:
    """A text without its ranges. A character that a range cuts in two goes as a whole."""

    @F.arrow_udf("string")
    def without(column: pa.Array, removed: pa.Array) -> pa.Array:
        pairs = zip(column, removed.to_pylist())
        return pa.array([_kept(x.as_buffer().to_pybytes(), own)[0].decode("utf-8", "ignore") if own else x.as_py() for x, own in pairs], pa.string())

    return without(text, ranges)


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it stands elsewhere in strings of 200 bytes, and the digest of the rest."""
    found = repeated_ranges(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", removal_summary("text", "ranges").alias("found")).select("doc_id", "found.*")
