"""Document quality: a linear classifier on n-gram indicators scaled by class log-count ratios.

Each text is a set of indicators: its byte trigrams, and trigrams of word
shapes (repeats of the word before, upper case, symbols), which show shouting,
markup debris and stuttering in any language. Every indicator is scaled by the
log ratio of its frequency in good and in bad documents; a hinge-loss model over
the scaled indicators is fitted by dual coordinate descent, and its margin is
turned into a probability. NULL and empty texts have no indicators and get the
score of a zero margin. Without labels of both kinds every text scores the
smoothed share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import fold, sample_rows
from tillroll.llm.text_arrays import LETTERS_DIGITS, NOT_SPACE, TextSlice, find_words, text_slices

BUCKETS = 1 << 16


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def _shape_trigrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Positions and buckets of the word-shape trigrams of a slice; none spans two texts."""
    words = find_words(part, NOT_SPACE, None)
    if not len(words.starts):
        return words.starts, words.starts
    totals = np.zeros((3, len(part.data) + 1), np.int32)
    np.cumsum((part.data >= 65) & (part.data <= 90), out=totals[0, 1:])
    np.cumsum((part.data >= 97) & (part.data <= 122), out=totals[1, 1:])
    np.cumsum(~LETTERS_DIGITS[part.data], out=totals[2, 1:])
    upper, lower, symbols = totals[:, words.ends] - totals[:, words.starts]
    row = np.repeat(np.arange(len(part)), np.diff(words.bounds))
    repeat = np.zeros(len(upper), np.int64)
    repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shape = repeat + 2 * ((upper > 1) & (lower == 0)) + 4 * np.minimum(symbols, 3)
    within = row[2:] == row[:-2]
    return words.starts[2:][within], ((shape[2:] * 256 + shape[1:-1] * 16 + shape[:-2]) * 7 % BUCKETS)[within]


def text_indicators(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slice after slice of rows: how many indicators each row has, and the indicators."""
    for part in text_slices(column):
        data = part.data.astype(np.uint32)
        grams = np.zeros(len(data), np.int64)
        if len(data) > 2:
            grams[:-2] = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        places, shapes = _shape_trigrams(part)
        lengths = np.diff(part.offsets)
        row = np.repeat(np.arange(len(part)), lengths)
        inner = np.arange(len(data)) < np.repeat(part.offsets[1:] - 2, lengths)
        seen = np.zeros((len(part), BUCKETS), bool)
        seen[row[inner], grams[inner]] = True
        seen[row[places], shapes] = True
        yield seen.sum(1), np.nonzero(seen)[1]


def _descend(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, passes: int) -> np.ndarray:
    """Dual coordinate descent for a linear model with hinge loss; rows have unit length."""
    weights, dual = np.zeros(BUCKETS), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            step = 1 - sign[i] * (weights[rows[i]] @ values[i])
            new = min(max(dual[i] + step, 0.0), cost[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities, by Newton steps."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p))
        beta = beta + np.clip(step, -2, 2)
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit_quality_model(labelled: DataFrame, text: str, label: str, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit on ``labelled``, a bounded sample; ``label`` is 1 for good and 0 for bad documents.

    Tasks turn the texts into indicators, which come to the driver with the
    labels. Every fifth row is kept from the fit and calibrates the margins.
    """

    @F.arrow_udf("array<int>")
    def indicators(column: pa.Array) -> pa.Array:
        blocks = list(text_indicators(column))
        sizes = np.concatenate([np.zeros(1, np.int64), *(n for n, _ in blocks)])
        found = np.concatenate([np.zeros(0, np.int64), *(x for _, x in blocks)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(found, pa.int32()))

    sample = labelled.select(F.col(label).cast("int").alias("good"), indicators(text).alias("grams")).toArrow()
    good = np.asarray(sample["good"]) == 1
    rows = [np.asarray(x.values) for x in sample["grams"]]
    share = (good.sum() + 1) / (len(good) + 2)
    constant = QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 1.0, float(np.log(share / (1 - share))))
    if min(good.sum(), (~good).sum()) < 2:
        return constant

    counts = np.ones((2, BUCKETS))
    for grams, is_good in zip(rows, good):
        counts[int(is_good)][grams] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratios[x] / max(np.linalg.norm(ratios[x]), 1e-9) for x in rows]

    kept = np.arange(len(rows)) % 5 == 0
    if min(good[~kept].sum(), (~good[~kept]).sum(), good[kept].sum(), (~good[kept]).sum()) == 0:
        kept = np.zeros(len(rows), bool)
    fit = np.flatnonzero(~kept)
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean()) * cost
    weights = _descend([rows[i] for i in fit], [values[i] for i in fit], np.where(good, 1.0, -1.0)[fit], balance[fit], passes)
    judge = np.flatnonzero(kept) if kept.any() else fit
    slope, offset = _calibrate(np.array([weights[rows[i]] @ values[i] for i in judge]), good[judge])
    return QualityModel(ratios, weights * ratios, slope, offset)


def quality_score(model: QualityModel, text: str) -> Column:
    """Probability from 0 to 1 that a text is a good document."""
    squares = model.ratios**2

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        margins = [np.zeros(0)]
        for sizes, grams in text_indicators(column):
            row = np.repeat(np.arange(len(sizes)), sizes)
            norm = np.sqrt(np.bincount(row, squares[grams], len(sizes)))
            margins.append(np.bincount(row, model.weights[grams], len(sizes)) / np.maximum(norm, 1e-9))
        margin = np.concatenate(margins) * model.slope + model.offset
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000, folds: int = 5) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, none of them in fold 0 of ``folds``."""
    wanted = labels.where(F.col("quality").isin(0, 1) & (fold("doc_id", folds) != 0)).select("doc_id", F.col("quality").alias("good"))
    texts = sample_rows(docs.select("doc_id", "text"), wanted.groupBy("doc_id").agg(F.min("good").alias("good")), "doc_id", sample)
    return fit_quality_model(texts, "text", "good")


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``threshold``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
