"""Secrets in texts: keys and passwords by their usual forms, and any other long random string.

Three patterns find what secrets mostly look like: a value assigned to a name such
as ``token``, an access key, and long hexadecimal numbers. What they miss is found by
two Markov models of characters, one of random strings and one of ordinary
identifiers. A long string counts as random if that's the likelier origin even
though only one in ``rarity`` of them is.

Both models are learned from samples that the patterns label: the values they find
are random, each different value once, and all other words of all texts are ordinary.
Tasks only count pairs of characters, so what reaches the driver doesn't grow with
the data. A string may also have been drawn evenly from all characters; so other kinds
of keys than those in the texts are found too, also where the patterns find none.

Places are counted in code points. NULL is the empty text and has no spans.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import text_slices

# Kinds of spans in the order that ranks spans with the same start.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
# Only texts with one of these can hold a span; tells them apart quickly.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""

CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = len(CHARACTERS) + 1
#: The number of each byte in the models; 0 is any byte that ends a string.
SYMBOL_OF = np.zeros(256, np.int64)
SYMBOL_OF[list(CHARACTERS)] = np.arange(1, SYMBOLS)


@dataclass
class RandomStringModel:
    """Log-likelihoods of the next character for random strings and ordinary identifiers."""

    random: np.ndarray
    ordinary: np.ndarray

    def evidence(self, string: str) -> float:
        """Log of how much likelier ``string`` is as a random string than as an ordinary identifier."""
        symbols = np.zeros(len(string) + 2, np.int64)
        symbols[1:-1] = SYMBOL_OF[np.frombuffer(string.encode("ascii"), np.uint8)]
        pairs = symbols[:-1], symbols[1:]
        evenly = -len(pairs[0]) * np.log(SYMBOLS)
        return float(np.logaddexp(self.random[pairs].sum(), evenly) - np.log(2) - self.ordinary[pairs].sum())


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of what the three patterns find, leftmost first for each."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)])


def _labelled_values(text: str) -> Iterator[str]:
    """Values found by the patterns, without the names they are assigned to."""
    for start, kind, end in pattern_spans(text):
        value = text[start:end]
        yield ASSIGNED.match(value)[2] if kind == 0 else value


def _pair_counts(symbols: np.ndarray) -> np.ndarray:
    return np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=SYMBOLS * SYMBOLS)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of characters: of each labelled value, by its digest, and of all other text, without one."""
    for batch in batches:
        ordinary = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for part in text_slices(batch.column(0)):
            symbols = np.insert(SYMBOL_OF[part.data], part.offsets, 0)
            ordinary += _pair_counts(symbols)
        random: dict[int, np.ndarray] = {}
        hinted = pc.fill_null(pc.match_substring_regex(batch.column(0), HINT), False)
        for text in batch.column(0).filter(hinted):
            for value in _labelled_values(text.as_py()):
                symbols = SYMBOL_OF[np.frombuffer(f" {value} ".encode("ascii"), np.uint8)]
                counts = _pair_counts(symbols)
                ordinary -= counts
                random[int.from_bytes(hashlib.sha256(value.encode()).digest()[:8], "big", signed=True)] = counts
        for value, counts in [(None, np.maximum(ordinary, 0)), *random.items()]:
            pairs = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(pairs), pa.int64()), pa.array(pairs, pa.int32()), pa.array(counts[pairs], pa.int64())],
                ["value", "pair", "pairs"],
            )


def learn_random_strings(docs: DataFrame, text: str = "text") -> RandomStringModel:
    """Learn both models from all texts of ``docs``; a value found many times counts once."""
    counted = docs.select(text).mapInArrow(_count_pairs, "value long, pair int, pairs long")
    each = counted.groupBy("value", "pair").agg(
        F.when(F.col("value").isNull(), F.sum("pairs")).otherwise(F.max("pairs")).alias("pairs")
    )
    totals = each.groupBy(F.col("value").isNotNull().alias("random"), "pair").agg(F.sum("pairs").alias("pairs"))
    counts = np.zeros((2, SYMBOLS * SYMBOLS))
    for row in totals.collect():
        counts[int(row["random"]), row["pair"]] = row["pairs"]
    counts = counts.reshape(2, SYMBOLS, SYMBOLS)
    counts[:, 0, 0] = 0
    smooth = counts + 1 / SYMBOLS
    ordinary, random = smooth / smooth.sum(2, keepdims=True)
    # One in ten characters of an identifier may be any, or the one before it again.
    ordinary = 0.9 * ordinary + 0.05 / SYMBOLS + 0.05 * np.eye(SYMBOLS)
    return RandomStringModel(np.log(random), np.log(ordinary))


def secret_spans(model: RandomStringModel, text: str, shortest: int = 20, rarity: float = 1_000_000) -> Column:
    """Array of (kind, start, end) by start, then kind. Strings of ``shortest`` or more characters may be random.

    A random string that overlaps what a pattern has found isn't listed again.
    """
    string = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % shortest)
    hint = HINT + r"|[A-Za-z0-9+/_=-]{%d}" % shortest
    least = float(np.log(rarity))

    def spans(found: str) -> list[tuple[int, int, int]]:
        known = pattern_spans(found)
        starts, ends = [x[0] for x in known], list(accumulate((x[2] for x in known), max))
        for match in string.finditer(found):
            start, end = match.span()
            before = bisect_left(starts, end)
            if not (before and ends[before - 1] > start) and model.evidence(match[0]) > least:
                known.append((start, 3, end))
        return sorted(known)

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(column: pa.Array) -> pa.Array:
        hinted = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, hint), False))
        sizes, flat = np.zeros(len(column) + 1, np.int32), []
        for row in hinted:
            found = spans(column[int(row)].as_py())
            sizes[row + 1] = len(found)
            flat += found
        kinds = pa.array([KINDS[kind] for _, kind, _ in flat], pa.string())
        starts, ends = (pa.array([x[i] for x in flat], pa.int64()) for i in (0, 2))
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays([kinds, starts, ends], ["kind", "start", "end"])
        )

    return find(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many each pattern finds, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(learn_random_strings(docs), "text").alias("found"))

    def of_kind(kind: str) -> Column:
        return F.filter("found", lambda x: x["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_pattern = F.filter("found", lambda x: x["kind"] != KINDS[3])
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
