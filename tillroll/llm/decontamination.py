"""Finding benchmark passages in training documents, and cutting them out.

Words are runs of letters a-z (A-Z lower-cased), digits and non-ASCII characters.
Each window of ten consecutive words of a benchmark item is searched in every
document; an item of fewer words is one window. Each batch of documents is a
shard with an FM-index of its own. Passages that hold a word no item has can't
match there, so the index keeps only the stretches between such words.

NULL and empty texts have no words, and items without words match nothing. Passages
of items without an id count and are cut like others, but aren't in the list of items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.text_arrays import LETTERS_DIGITS, find_words, text_slices

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"


@dataclass
class Phrases:
    """Distinct windows as word ids (from 1) with their sizes, and the items each is in."""

    vocabulary: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    items: list[np.ndarray]
    names: np.ndarray


def benchmark_phrases(names: list[str], texts: pa.Array, width: int = WINDOW_WORDS) -> Phrases:
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_slices(texts):
        words = find_words(part, LETTERS_DIGITS)
        hashes.append(words.hashes)
        owner.append(part.first + np.repeat(np.arange(len(part)), np.diff(words.bounds)))
    vocabulary, ids = np.unique(np.concatenate(hashes), return_inverse=True)
    ids, owner = ids + 1, np.concatenate(owner)
    found: dict[tuple, set] = {}
    for item, own in zip(*(np.unique(owner), np.split(ids, np.flatnonzero(np.diff(owner)) + 1)) if len(ids) else ((), ())):
        for at in range(max(1, len(own) - width + 1)):
            found.setdefault(tuple(own[at : at + width].tolist()), set()).add(int(item))
    sizes = np.array([len(x) for x in found], np.int64)
    table = np.zeros((len(found), width), np.int64)
    for i, phrase in enumerate(found):
        table[i, : len(phrase)] = phrase
    return Phrases(vocabulary, table, sizes, [np.array(sorted(x)) for x in found.values()], np.array(names, object))


def _stretches(column: pa.Array, phrases: Phrases):
    """Number of words of each row, and the words that could be in a match: ids, rows, word numbers and byte spans.

    Each stretch of such words in a row is followed by a separator.
    """
    counts, kept = [], []
    shortest = int(phrases.sizes.min())
    for part in text_slices(column):
        words = find_words(part, LETTERS_DIGITS)
        counts.append(np.diff(words.bounds))
        if not len(words.hashes):
            continue
        at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
        ids = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
        row = np.repeat(np.arange(len(part)), counts[-1])
        cuts = np.flatnonzero((ids[1:] == 0) | (ids[:-1] == 0) | (row[1:] != row[:-1])) + 1
        begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(ids)]])
        long = (ids[begins] > 0) & (ends - begins >= shortest)
        begins, sizes = begins[long], (ends - begins)[long] + 1
        if not len(begins):
            continue
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        word = np.repeat(begins, sizes) + nth
        last = nth == np.repeat(sizes - 1, sizes)
        word[last] -= 1
        first_byte = words.starts[word] - part.offsets[row[word]]
        kept.append(np.stack([np.where(last, 0, ids[word]), part.first + row[word], word - words.bounds[row[word]], first_byte, first_byte + words.ends[word] - words.starts[word]]))
    return np.concatenate([np.zeros(0, np.int64), *counts]), np.concatenate([np.zeros((5, 0), np.int64), *kept], 1)


def _merged(spans: list[dict]) -> list[dict]:
    """Union of word spans that may overlap or touch."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["first_word"]):
        if out and span["first_word"] <= out[-1]["end_word"]:
            if span["end_word"] > out[-1]["end_word"]:
                out[-1] = out[-1] | {"end_word": span["end_word"], "end_byte": span["end_byte"]}
        else:
            out.append(span)
    return out


def search_shard(column: pa.Array, phrases: Phrases) -> tuple[np.ndarray, dict[int, tuple[set, list[dict]]]]:
    """Words of each row; and for rows with a match, the items found there and the spans of their words."""
    if not len(phrases.sizes):
        return np.concatenate([np.zeros(0, np.int64), *(np.diff(find_words(p, LETTERS_DIGITS).bounds) for p in text_slices(column))]), {}
    counts, (ids, row, word, first_byte, end_byte) = _stretches(column, phrases)
    if not len(ids):
        return counts, {}
    index = FMIndex(ids, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.ids, phrases.sizes)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    at = index.locate(np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[phrase])

    found: dict[int, tuple[set, list[dict]]] = {}
    for own_row, own_phrase in set(zip(row[at].tolist(), phrase.tolist())):
        found.setdefault(own_row, (set(), []))[0].update(x for x in phrases.names[phrases.items[own_phrase]].tolist() if x is not None)
    marks = np.zeros(len(ids) + 1, np.int64)
    np.add.at(marks, at, 1)
    np.add.at(marks, at + phrases.sizes[phrase], -1)
    hit = np.concatenate([[False], np.cumsum(marks)[:-1] > 0, [False]])
    for a, b in zip(np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])):
        span = {"first_word": word[a], "end_word": word[b - 1] + 1, "first_byte": first_byte[a], "end_byte": end_byte[b - 1]}
        found[int(row[a])][1].append({k: int(v) for k, v in span.items()})
    return counts, found


def found_phrases(phrases: Phrases, text: str, earlier: Column | None = None) -> Column:
    """Struct of a text's words, hit words, items found and merged spans, joined with what an ``earlier`` search found."""

    def search(column: pa.Array, before: list | None) -> pa.Array:
        counts, found = search_shard(column, phrases)
        rows = []
        for i, n in enumerate(counts.tolist()):
            items, spans = found.get(i, (set(), []))
            if before is not None:
                items, spans = items | set(before[i]["items"]), spans + before[i]["spans"]
            spans = _merged(spans)
            rows.append({"n_words": n, "n_hit": sum(s["end_word"] - s["first_word"] for s in spans), "items": sorted(items), "spans": spans})
        span = pa.struct([(x, pa.int64()) for x in ("first_word", "end_word", "first_byte", "end_byte")])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    if earlier is None:

        @F.arrow_udf(FOUND)
        def first(column: pa.Array) -> pa.Array:
            return search(column, None)

        return first(text)

    @F.arrow_udf(FOUND)
    def more(column: pa.Array, before: pa.Array) -> pa.Array:
        return search(column, before.to_pylist())

    return more(text, earlier)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "contamination") -> DataFrame:
    """Adds the struct ``output``: n_words, n_hit, items (ids as text) and spans to cut.

    The items are searched in blocks of about 8 MB of text, each sent to all tasks.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = 1 + size // BLOCK_BYTES, None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = pa.concat_arrays(own["text"].chunks) if own.num_rows else pa.array([], pa.string())
        found = found_phrases(benchmark_phrases(own["item"].to_pylist(), texts), text, found)
    return docs.withColumn(output, found)


def cut_spans(text: str, spans: str) -> Column:
    """A text without the bytes of its spans; NULL stays NULL."""

    @F.arrow_udf("string")
    def cut(column: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for value, own in zip(column.to_pylist(), removed.to_pylist()):
            if value and own:
                data, at, parts = value.encode("utf-8"), 0, []
                for span in own:
                    parts.append(data[at : span["first_byte"]])
                    at = span["end_byte"]
                value = b"".join([*parts, data[at:]]).decode("utf-8")
            kept.append(value)
        return pa.array(kept, pa.string())

    return cut(F.col(text), F.col(spans))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
