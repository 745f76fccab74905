"""Document fingerprints from spot signatures.

A spot is a common word (an anchor such as "the") and the two content words that
follow it; what a document says between common words identifies it, while menus
and link lists leave few spots. A text with fewer than five spots, or less than one
for every ten words, adds all its three-word windows, so that a change anywhere shows.
One without words uses its characters as a whole, so every text but the empty one has
signatures. The fingerprint is the sorted set of signatures.

Sets are partitioned by length: two sets can be alike to a degree t only if the
shorter has at least t times the length of the longer, so pairs from partitions
further apart are told apart without a comparison. Two empty sets are alike (1),
an empty and another set are not (0). NULL counts as the empty text.
"""

from __future__ import annotations

import binascii
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import LETTERS_DIGITS, SpanHasher, find_words, mix, text_slices, window_hashes

#: Common words of English, German, French and Spanish.
COMMON_WORDS = """
the a an and or of to in on at by for from with as is are was be been it that this which he she they not
der die das und oder ein eine ist sind war zu in im von mit auf für den dem des nicht sich als auch
le la les un une et ou de du des est sont dans en que qui pour par sur pas au ce il elle
el los las uno y o es son del al con por para se no su lo como más
""".split()
CHAIN = 2
FEW_SPOTS = 5
WORDS_A_SPOT = 10
NO_HASH = np.uint64(0x165667B19E3779F9)


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.concatenate([find_words(x, LETTERS_DIGITS).hashes for x in text_slices(pa.array(words))]))


def signature_sets(column: pa.Array, anchors: np.ndarray) -> list[np.ndarray]:
    """The sorted set of 32-bit signatures of every text."""
    sets = []
    for part in text_slices(column):
        words = find_words(part, LETTERS_DIGITS)
        n = len(words.hashes)
        at = np.minimum(np.searchsorted(anchors, words.hashes), len(anchors) - 1)
        common = anchors[at] == words.hashes
        content = np.flatnonzero(~common)
        row = np.repeat(np.arange(len(part)), np.diff(words.bounds))
        spots = np.flatnonzero(common)
        follows = np.searchsorted(content, spots)
        whole = follows + CHAIN <= len(content)
        spots, follows = spots[whole], follows[whole]
        if n:
            inside = row[content[follows + CHAIN - 1]] == row[spots] if len(spots) else np.zeros(0, bool)
            spots, follows = spots[inside], follows[inside]
        chain = words.hashes[spots] if n else np.zeros(0, np.uint64)
        for k in range(CHAIN):
            chain = mix(chain * NO_HASH + words.hashes[content[follows + k]]) if len(spots) else chain
        bounds = np.searchsorted(row[spots] if n else spots, np.arange(len(part) + 1))
        windows, window_bounds = window_hashes(words, CHAIN + 1)
        texts = SpanHasher(part.data)(part.offsets[:-1], part.offsets[1:])
        for i in range(len(part)):
            own = chain[bounds[i] : bounds[i + 1]]
            if len(own) < FEW_SPOTS or len(own) * WORDS_A_SPOT < words.bounds[i + 1] - words.bounds[i]:
                own = np.concatenate([own, windows[window_bounds[i] : window_bounds[i + 1]]])
            if not len(own) and part.offsets[i + 1] > part.offsets[i]:
                own = texts[i : i + 1]
            sets.append(np.unique((own >> np.uint64(32)).astype("<u4")))
    return sets


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 without comparing them if their lengths rule out ``at_least``."""
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if not short or short < at_least * long:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (short + long - shared)


def with_next_text(docs: DataFrame, order: str, text: str, rows_a_bucket: int = 20_000) -> DataFrame:
    """Adds ``next_text``: that of the row that follows by ``order``, and for the last row the first one's.

    Rows are dealt by ranges of ``order``, and each range borrows the first row of the next.
    """
    docs = docs.select(order, F.coalesce(text, F.lit("")).alias(text))
    ids = docs.select(order)
    buckets = 1 + ids.count() // rows_a_bucket
    cuts = np.array(sorted(set(ids.approxQuantile(order, [i / buckets for i in range(1, buckets)], 0.1 / buckets))) if buckets > 1 else [])

    @F.arrow_udf("int")
    def bucket_of(column: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, column.to_numpy(zero_copy_only=False), "right"), pa.int32())

    dealt = docs.withColumn("_bucket", bucket_of(order))
    heads = sorted((r["first"], r["_bucket"]) for r in dealt.select(order, "_bucket").groupBy("_bucket").agg(F.min(order).alias("first")).collect())
    lends = {first: heads[i - 1][1] for i, (first, _) in enumerate(heads)}
    if lends:
        lent = F.create_map(*[F.lit(x) for pair in lends.items() for x in pair])[F.col(order)]
        seats = F.array(F.struct(F.col("_bucket").alias("bucket"), F.lit(0).alias("lent")), F.struct(lent.alias("bucket"), F.lit(1).alias("lent")))
        dealt = dealt.withColumn("_seat", F.explode(F.filter(seats, lambda x: x["bucket"].isNotNull())))
    else:
        dealt = dealt.withColumn("_seat", F.struct(F.col("_bucket").alias("bucket"), F.lit(0).alias("lent")))
    line = Window.partitionBy("_seat.bucket").orderBy("_seat.lent", order, text)
    return dealt.withColumn("next_text", F.lead(text).over(line)).where("_seat.lent = 0").drop("_bucket", "_seat")


def compared_fingerprints(text: str, next_text: str, common_words: list[str] | None = None) -> Column:
    """Fingerprints of a text and of its edited text, whose second half is the next text's beginning, and their likeness."""
    anchors = _word_hashes(common_words or COMMON_WORDS)

    @F.arrow_udf("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compare(column: pa.Array, following: pa.Array) -> pa.Array:
        texts, after = column.to_pylist(), [x or "" for x in following.to_pylist()]
        edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(texts, after)]
        own = signature_sets(column, anchors)
        changed = signature_sets(pa.array(edited, pa.string()), anchors)
        known = dict(zip(texts, own))
        missing = [x for x in dict.fromkeys(after) if x not in known]
        known |= zip(missing, signature_sets(pa.array(missing, pa.string()), anchors))
        rows = [
            pa.array([len(x) for x in texts], pa.int64()),
            pa.array([hashlib.sha256(x.encode("utf-8")).hexdigest() for x in edited]),
            pa.array([binascii.b2a_base64(x.tobytes(), newline=False).decode() for x in own]),
            pa.array([binascii.b2a_base64(x.tobytes(), newline=False).decode() for x in changed]),
            pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
            pa.array([likeness(a, known[y]) for a, y in zip(own, after)], pa.float64()),
        ]
        return pa.StructArray.from_arrays(rows, ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return compare(text, next_text)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it stays when half of the text is replaced by the next document's."""
    docs = with_next_text(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id", "text")
    return docs.select("doc_id", compared_fingerprints("text", "next_text").alias("found")).select("doc_id", "found.*")
