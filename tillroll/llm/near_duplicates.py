"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Words lie between white space (A-Z lower-cased), and a document is the set of its
shingles of consecutive words; one with fewer words is its whole word sequence.
Two documents link when their sets' Jaccard similarity reaches a threshold.

With shingles in one order, rare ones first, sets that link share one of their
first shingles. Documents with the same size and the same first shingles form a
group, and only groups are paired. To find all components without listing all pairs
of a large group of copies, each document is first compared with the most typical
one that shares a first shingle, which has the fewest changes of its own, and then
with neighbours by size. The last round compares every remaining pair of documents
that are not in one component and share a first shingle early enough to link.

NULL and wordless texts have no shingles and link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.sampling import join_list
from tillroll.llm.text_arrays import NOT_SPACE, SLICE_ROWS, find_words, text_slices, window_hashes
from tillroll.session import materialize, scratch_path

SHINGLE_WORDS = 5
COUNTERS = 1 << 22
BLOCK = 1 << 16
SKETCH = 16


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of every text."""
    for part in text_slices(column):
        hashes, bounds = window_hashes(find_words(part, NOT_SPACE), width)
        hashes = hashes.view(np.int64)
        for i in range(len(part)):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def shingle_counts(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How often shingles occur in all texts, by the last bits of their hash.

    The table has a fixed size, so shingles share places; that only blurs the order that
    the counts put shingles in. Tasks send their tables in compressed blocks, which are
    added up one at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes = window_hashes(find_words(part, NOT_SPACE), width)[0]
                np.add.at(times, (hashes & np.uint64(COUNTERS - 1)).view(np.int64), np.uint32(1))
        blocks = [(k, pa.compress(x.tobytes(), "zstd", asbytes=True)) for k, x in enumerate(times.reshape(-1, BLOCK)) if x.any()]
        yield pa.RecordBatch.from_pylist([{"block": k, "times": x} for k, x in blocks], pa.schema({"block": pa.int64(), "times": pa.binary()}))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * BLOCK, "zstd"), np.uint32)
                sums[k] = sums.get(k, 0) + own.astype(np.uint64)
        for k, x in sums.items():
            yield pa.RecordBatch.from_pylist([{"block": k, "times": np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes()}])

    kinds = "block long, times binary"
    found = docs.select(text).mapInArrow(count, kinds).repartition("block").mapInArrow(add, kinds).toArrow()
    times = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint32)
    for k, x in zip(found["block"].to_pylist(), found["times"]):
        times[k] = np.frombuffer(x.as_buffer(), np.uint32)
    return times.ravel()


def _shared_at_least(size: Column | int, other: Column | int, percent: int) -> Column:
    """Shingles that sets of two sizes share at least if they link."""
    return F.ceil((size + other) * percent / F.lit(100 + percent) - 1e-9)


def profiles(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Size, digest, group, lowest hashes (a sketch) and first shingles of every document's set.

    ``typical`` is higher for sets of more frequent shingles. The first shingles are the
    rarest, in an order that is the same for all sets.

    Each task lists the first shingles of a group once, however many copies it meets.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = broadcast.value
        listed: set[int] = set()
        for batch in batches:
            sizes, digests, groups, shares, sketches, prefixes = [], [], [], [], [], []
            for own in shingle_sets(batch.column(1), width):
                n = len(own)
                order = times[own & (COUNTERS - 1)]
                first = own[np.argsort(order, kind="stable")[: n - -(-percent * n // 100) + 1]] if n else own
                group = int.from_bytes(hashlib.blake2b(first.tobytes(), digest_size=8, salt=n.to_bytes(8, "little")).digest(), "little", signed=True)
                sizes.append(n)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                groups.append(group)
                shares.append(int(1000 * np.log2(order + 1.0).sum() / max(n, 1)))
                sketches.append(own[:SKETCH])
                prefixes.append(None if group in listed or not n else first)
                listed.add(group)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(groups, pa.int64()), pa.array(shares, pa.int64())]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in (sketches, prefixes)]
            yield pa.RecordBatch.from_arrays(columns, [key, "size", "digest", "group", "typical", "sketch", "first"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(describe, f"`{key}` {kind}, size long, digest binary, group long, typical long, sketch array<long>, first array<long>")


def set_bits(own: np.ndarray) -> bytes:
    """A set's size, then one bit for each of 4096 hash values that occur in it.

    Where the bits of two sets differ, an element of one isn't in the other.
    """
    bits = np.zeros(4096, np.uint8)
    bits[own & 4095] = 1
    return len(own).to_bytes(8, "little") + np.packbits(bits).tobytes()


def text_bits(texts: DataFrame, width: int) -> DataFrame:
    """The ``bits`` of the sets of texts (node, text), few at a time in memory."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                bits = [set_bits(x) for x in shingle_sets(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits, pa.binary())], ["node", "bits"])

    return texts.mapInArrow(pack, f"node {texts.schema['node'].dataType.simpleString()}, bits binary")


def linked(texts: DataFrame, bits: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets reach the threshold, counted exactly.

    Pairs whose bits differ too often are dropped first. For the others the texts
    move, which are smaller than their sets, and the sets are made again from them.
    """

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, 520) for x in (left, right))
        size = (a[:, :8].copy().view(np.int64) + b[:, :8].copy().view(np.int64)).ravel()
        apart = np.bitwise_count(a[:, 8:] ^ b[:, 8:]).sum(1, dtype=np.int64)
        return pa.array((100 + percent) * apart <= (100 - percent) * size)

    @F.arrow_udf("boolean")
    def reach(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(shingle_sets(left, width), shingle_sets(right, width)):
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            found.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(found, pa.bool_())

    for held, column, test in ((bits, "bits", possible), (texts, "text", reach)):
        ends = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b"))
        both = join_list(held.select("node", column), ends, "node").groupBy("a", "b")
        pairs = both.agg(F.min_by(column, "node").alias("_left"), F.max_by(column, "node").alias("_right")).where(test("_left", "_right")).select("a", "b")
    return pairs


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, group, component) after joining the components that ``links`` (a, b) connect."""
    links, component = materialize(links), labels.select("node", "component")
    bridges = links.join(component.toDF("a", "low"), "a").join(component.toDF("b", "high"), "b").select(F.col("low").alias("a"), F.col("high").alias("b"))
    joined = connected_components(bridges).toDF("component", "whole")
    return materialize(labels.join(joined, "component", "left").select("node", "group", F.coalesce("whole", "component").alias("component")))


def _mixed_seats(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """First shingles by group and component, where several components share the shingle."""
    seats = shared.join(labels.select("group", "component").distinct(), "group")
    mixed = seats.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return materialize(seats.join(mixed.select("shingle"), "shingle"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) of every row; a component is named by its smallest key.

    ``percent`` is the least Jaccard similarity of a link. Rows that repeat a key or
    have none are documents of their own, with one result each; a component without
    any key is named NULL.
    """
    spark = docs.sparkSession
    docs = docs.select(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("node"), F.col(text).alias("text"))
    path = scratch_path(spark, "near-duplicates")
    profiles(docs, "node", "text", width, percent).write.parquet(f"{path}/profiles")
    profile = spark.read.parquet(f"{path}/profiles")
    same_set = profile.where("size > 0").groupBy("size", "digest", "group").agg(F.min("node").alias("node"), F.first("sketch").alias("sketch"))
    same_set.write.parquet(f"{path}/sets")
    members = spark.read.parquet(f"{path}/sets")

    postings = profile.where("first is not null").select("group", "size", "typical", F.posexplode("first").alias("place", "shingle"))
    postings = postings.repartition("shingle").groupBy("shingle", "group", "size", "place").agg(F.max("typical").alias("typical"))
    # A link's smaller set has the shared shingle early, and the sizes are close. Places without such a partner go.
    line = Window.partitionBy("shingle").orderBy("size", "group")
    early = F.col("size") - F.col("place") >= _shared_at_least(F.col("size"), F.col("size"), percent)
    below = F.last(F.when(early, F.col("size")), ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1))
    several = postings.withColumns({"early": early, "below": below, "above": F.lead("size").over(line)})
    several = several.where(f"below * 100 >= size * {percent} or early and size * 100 >= above * {percent}")
    several.select("shingle", "group", "size", "place", "typical").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    crowded = members.groupBy("group").agg(F.count("*").alias("sets")).where("sets > 1")
    wanted = materialize(members.join(shared.select("group").union(crowded.select("group")).distinct(), "group", "left_semi").select("node"))
    text_bits(join_list(docs, wanted, "node", "left_semi"), width).write.parquet(f"{path}/bits")
    bits = spark.read.parquet(f"{path}/bits")

    # Neighbours in groups, then groups with the typical one of each first shingle, then neighbours by
    # size. Copies have most of their lowest hashes in common; pairs without wait for the last round.
    inner = members.select("node", F.lag("node").over(Window.partitionBy("group").orderBy("node")).alias("beside")).where("beside is not null")
    labels = members.select("node", "group", F.col("node").alias("component"))
    labels = _merged(labels, linked(docs, bits, inner.toDF("a", "b"), width, percent))
    one = materialize(members.groupBy("group").agg(F.min_by(F.struct("node", "sketch"), "node").alias("of")))

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("other.component <> component and other.group <> group").select("group", F.col("other.group").alias("before")).distinct()
        pairs = pairs.join(one.withColumnRenamed("of", "a"), "group").join(one.select(F.col("group").alias("before"), F.col("of").alias("b")), "before")
        alike = 2 * F.size(F.array_intersect("a.sketch", "b.sketch")) >= F.least(F.size("a.sketch"), F.size("b.sketch"))
        pairs = pairs.where(alike).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
        return _merged(labels, linked(docs, bits, pairs, width, percent))

    place = F.struct("group", "component")
    seats = _mixed_seats(shared, labels)
    labels = compare(seats.join(seats.groupBy("shingle").agg(F.max_by(place, F.struct("typical", "group")).alias("other")), "shingle"))
    line = Window.partitionBy("shingle").orderBy("size", "group")
    labels = compare(_mixed_seats(shared, labels).withColumn("other", F.lag(place).over(line)))

    # Pairs of different components. The first shingle that two sets share has all others behind it,
    # in both, so its places show how many they can share at most.
    seats = _mixed_seats(shared, labels)
    sides = seats.groupBy("shingle", "component").agg(F.max(F.expr("size - place")).alias("left"), F.min("size").alias("least"), F.max("size").alias("most"))
    side_a, side_b = (sides.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in sides.columns[1:])) for side in "ab")
    likely = F.expr("least(left_a, left_b)") >= _shared_at_least(F.col("least_a"), F.col("least_b"), percent)
    meet = side_a.join(side_b, "shingle").where(likely & F.expr(f"component_a <> component_b and most_b * 100 >= least_a * {percent} and least_b <= most_a"))
    meet = meet.select("shingle", "component_a", "component_b")
    a, b = (seats.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("component", "group", "size", "place"))) for side in "ab")
    ordered = F.expr("size_b < size_a or size_b = size_a and component_b < component_a")
    enough = F.expr("least(size_a - place_a, size_b - place_b)") >= _shared_at_least(F.col("size_a"), F.col("size_b"), percent)
    apart = meet.join(a, ["shingle", "component_a"]).join(b, ["shingle", "component_b"]).where(ordered & enough)
    apart = apart.select("group_a", "group_b", "component_a", "component_b").distinct()
    in_a, in_b = (labels.select(*(F.col(c).alias(f"{c}_{side}") for c in ("group", "component")), F.col("node").alias(side)) for side in "ab")
    across = apart.join(in_a, ["group_a", "component_a"]).join(in_b, ["group_b", "component_b"]).select("a", "b")
    within = in_a.join(in_b, (F.col("group_a") == F.col("group_b")) & (F.col("component_a") < F.col("component_b"))).select("a", "b")
    pairs = across.union(within).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    labels = _merged(labels, linked(docs, bits, pairs, width, percent)).withColumnRenamed("component", "component_id")

    named = members.drop("group").join(labels, "node").select("size", "digest", "component_id")
    found = profile.select("node", "size", "digest").join(named, ["size", "digest"], "left")
    return found.select(F.col("node.key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "node")["key"].alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike to 85 % or more."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85)
