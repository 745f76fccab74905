"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is its bigrams and trigrams of code points (A-Z lower-cased), hashed into
buckets and weighted by their share of the text times their inverse document
frequency. The model is trained with follow-the-regularised-leader steps under an
elastic-net penalty, which leaves most weights at zero, and its probabilities are
then calibrated by a temperature. NULL texts and texts without a letter are
``und`` with score 0, and so is every text if no language could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import fold, sample_rows
from tillroll.llm.text_arrays import LOWER, text_slices

BUCKETS = 1 << 16
UNKNOWN = "und"
SCALE = 30.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def character_grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slice after slice: how many rows it has, and the row and bucket of each n-gram."""
    for part in text_slices(column):
        points = np.frombuffer(LOWER[part.data].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
        row = np.repeat(np.arange(len(part)), np.diff(ends))
        pair = (points[:-1] * np.uint32(0x85EBCA6B) ^ points[1:] * np.uint32(0xC2B2AE35)) * np.uint32(0x9E3779B1)
        triple = (pair[:-1] ^ points[2:] * np.uint32(0x27D4EB2F)) * np.uint32(0x9E3779B1) + np.uint32(0x165667B1)
        whole, long = row[1:] == row[:-1], row[2:] == row[:-2]
        grams = np.concatenate([pair[whole], triple[long]]) >> np.uint32(16)
        yield len(part), np.concatenate([row[1:][whole], row[2:][long]]), grams


def inverse_document_frequency(docs: DataFrame, text: str) -> np.ndarray:
    """log((1 + documents) / (1 + documents with the n-gram)) of every bucket, over all of ``docs``.

    Each task counts its own documents; what is added up is one row a bucket and task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            found[BUCKETS] += len(batch)
            for size, rows, grams in character_grams(batch.column(0)):
                seen = np.zeros((size, BUCKETS), bool)
                seen[rows, grams] = True
                found[:BUCKETS] += seen.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["gram", "docs"])

    counted = docs.select(text).mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs")).toArrow()
    totals = np.zeros(BUCKETS + 1)
    totals[np.asarray(counted["gram"])] = np.asarray(counted["docs"])
    return np.log((1 + totals[BUCKETS]) / (1 + totals[:BUCKETS]))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, classes: int, passes: int, alpha: float, l1: float, l2: float) -> np.ndarray:
    """Weights (bucket by class) after ``passes`` over the rows; the last bucket is the bias."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def solve(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            weights = solve(at)
            error = _softmax(value @ weights) - (np.arange(classes) == target[i])
            gradient = value[:, None] * error
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * weights
            n[at] += gradient**2
    return solve(slice(None))


def fit_language_model(labelled: DataFrame, text: str, label: str, idf: np.ndarray, passes: int = 3, alpha: float = 0.3, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit on ``labelled``, a bounded sample, which comes to the driver; every fifth row only calibrates."""
    sample = labelled.select(text, label).toArrow().combine_chunks()
    names = sample[label].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rows = []
    for chunk in sample[text].chunks:
        for size, row, grams in character_grams(chunk):
            order = np.argsort(row, kind="stable")
            for own in np.split(grams[order], np.searchsorted(row[order], np.arange(1, size))):
                at, times = np.unique(own, return_counts=True)
                rows.append((np.append(at, BUCKETS).astype(np.int64), np.append(SCALE * idf[at] * times / max(len(own), 1), 1.0)))
    target = np.array([languages.index(x) for x in names])
    kept = np.arange(len(rows)) % 5 == 0
    fit = np.flatnonzero(~kept) if len(rows) >= 50 else np.arange(len(rows))
    weights = _follow_leader([rows[i] for i in fit], target[fit], len(languages), passes, alpha, l1, l2)
    judge = np.flatnonzero(kept)
    logits = np.array([value @ weights[at] for at, value in (rows[i] for i in judge)])
    loss = {t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(judge)), target[judge]], 1e-12)).mean() for t in np.geomspace(0.2, 5, 40)}
    return LanguageModel(languages, SCALE * idf[:, None] * weights[:-1], weights[-1], float(min(loss, key=loss.get)))


def predicted_language(model: LanguageModel, text: str) -> Column:
    """Struct of the likeliest language of a text (``lang``) and its probability (``score``)."""

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for size, rows, grams in character_grams(column):
            if not model.languages:
                names, scores = names + [UNKNOWN] * size, scores + [0.0] * size
                continue
            total = np.maximum(np.bincount(rows, minlength=size), 1)
            logits = np.stack([np.bincount(rows, w[grams], size) / total for w in model.weights.T], 1) + model.bias
            chance = _softmax(logits / model.temperature)
            names += [model.languages[k] for k in chance.argmax(1)]
            scores += chance.max(1).tolist()
        known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)
        return pa.StructArray.from_arrays(
            [pc.if_else(known, pa.array(names, pa.string()), UNKNOWN), pc.if_else(known, pa.array(scores, pa.float64()), 0.0)], ["lang", "score"]
        )

    return predict(text)


def learn_languages(docs: DataFrame, sample: int = 6000, folds: int = 4, held_out: int = 2) -> LanguageModel:
    """Learn from documents with a language outside the held-out fold.

    Document frequencies cover all of them; the regression is fitted on at most ``sample``.
    """
    known = docs.where(F.col("lang").isNotNull() & (fold("doc_id", folds) != held_out))
    chosen = known.groupBy("doc_id").agg(F.min("lang").alias("language"))
    texts = sample_rows(known.select("doc_id", "text"), chosen, "doc_id", sample)
    return fit_language_model(texts, "text", "language", inverse_document_frequency(known, "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs)
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), predicted_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
