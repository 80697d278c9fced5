"""Score texts for quality from trusted good examples and unlabelled web text alone.

What a good text looks like is known from labels; what a bad one looks like is
not, for the web text holds both.  The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning:

    prior * loss(good as good) + max(0, loss(web as bad) - prior * loss(good as bad))

The prior, the share of good texts in the web text, is estimated first: a plain
classifier of good against web text ranks both, and where its highest scores lie
only good texts are left, so there the web text's share over that of the good
texts is the prior.

Features describe a text's form in any language: how often one kind of
character follows another, how often a word returns at once or within ``NEARBY``
words, and the mean length of words.  They are shares, so length doesn't matter.

Null and empty texts have no features, which the model scores like any other
text.  Repeated rows get equal scores.  Without good examples all scores are a half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import PIECE, SPACED, map_batches, read_table, string_bytes, word_groups
from starloom.llm.toxicity import held_out

#: Rows to learn from, of good and of unlabelled texts each.
SAMPLE = 20_000
NEARBY = 8
TURNS, STEP, SHRINKAGE = 600, 0.05, 1e-4

#: Kinds of bytes: other signs, digits, a-z, A-Z, beyond ASCII, blanks, line breaks, marks of a sentence.
KINDS = 8
_KIND = np.zeros(256, np.uint8)
_KIND[48:58], _KIND[97:123], _KIND[65:91], _KIND[128:], _KIND[[32, 9]], _KIND[[10, 13]] = 1, 2, 3, 4, 5, 6
_KIND[[ord(c) for c in ".,;:?'\"-()"]] = 7
N_FEATURES = KINDS * KINDS + 3


def features(column: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers for each text, from all of its bytes."""
    data, offsets = string_bytes(column)
    pairs = np.zeros(len(column) * KINDS * KINDS, np.int64)
    for at in range(int(offsets[0]), int(offsets[-1]), PIECE):
        end = min(int(offsets[-1]), at + PIECE)
        kinds = _KIND[data[max(at - 1, 0): end]].astype(np.int64)
        if at == 0:
            kinds = np.concatenate(([6], kinds))
        first, last = np.searchsorted(offsets, [at, end - 1], "right") - 1
        bounds = np.clip(offsets[first: last + 2], at, end)
        begins = offsets[first: last + 1]
        begins = begins[(begins >= at) & (begins < end) & (offsets[first + 1: last + 2] > begins)] - at
        before = kinds[:-1].copy()
        before[begins] = 6  # a text starts like a line
        rows = np.repeat(np.arange(first, last + 1), np.diff(bounds))
        found = np.bincount((rows - first) * KINDS * KINDS + before * KINDS + kinds[1:])
        pairs[first * KINDS * KINDS: first * KINDS * KINDS + len(found)] += found
    pairs = pairs.reshape(len(column), -1)
    words = np.zeros((len(column), 3))
    for group in word_groups(column, SPACED, lower=True):
        row = np.repeat(np.arange(len(group.counts)), group.counts)
        again, at_once = np.zeros(len(row), bool), np.zeros(len(row), bool)
        for lag in range(1, min(NEARBY, len(row) - 1) + 1):
            again[lag:] |= (group.hashes[lag:] == group.hashes[:-lag]) & (row[lag:] == row[:-lag])
            if lag == 1:
                at_once[:] = again
        for i, measure in enumerate((again, at_once, (group.ends - group.begins) / 100)):
            words[group.first: group.last, i] = np.bincount(row, measure, len(group.counts)) / np.maximum(group.counts, 1)
    shares = pairs / np.maximum(pairs.sum(1, keepdims=True), 1)
    return np.sqrt(np.concatenate((shares, words), 1))


@dataclass
class Model:
    """A logistic curve over standardised features; ``prior`` is the estimated share of good texts."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _curve(_standard(rows, self.centre, self.scale) @ self.weights)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _standard(rows: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features in units of their spread, within ten of them, after a constant."""
    return np.column_stack((np.ones(len(rows)), np.clip((rows - centre) / scale, -10, 10)))


def _descend(gradient, size: int) -> np.ndarray:
    """Weights after ``TURNS`` steps of Adam."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for turn in range(1, TURNS + 1):
        g = gradient(w) + SHRINKAGE * w
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= STEP * (1 - turn / (TURNS + 1)) * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return w


def estimated_prior(good: np.ndarray, web: np.ndarray) -> float:
    """Share of good texts in ``web``, from scores of texts that the ranking classifier didn't learn from."""
    cuts = np.unique(good)
    above_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    above_web = 1 - np.searchsorted(np.sort(web), cuts) / len(web)
    doubt = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(web))
    best = np.argmin((above_web + doubt) / above_good)
    return float(np.clip(above_web[best] / above_good[best], 0.01, 0.99))


def fitted(good: np.ndarray, web: np.ndarray) -> Model:
    """The model for features of good texts and of unlabelled ones."""
    if not len(good) or not len(web):
        return Model(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1), 0.5)
    centre, scale = web.mean(0), web.std(0) + 1e-3
    good, web = _standard(good, centre, scale), _standard(web, centre, scale)
    learned_good, learned_web = good[::2], web[::2]
    ranking = _descend(lambda w: (learned_web.T @ _curve(learned_web @ w) / len(learned_web)
                                  - learned_good.T @ _curve(-learned_good @ w) / len(learned_good)) / 2, good.shape[1])
    prior = estimated_prior((good[1::2] if len(good) > 1 else good) @ ranking, (web[1::2] if len(web) > 1 else web) @ ranking)

    def gradient(w: np.ndarray) -> np.ndarray:
        of_good, of_web = good @ w, web @ w
        bad_risk = np.logaddexp(0, of_web).mean() - prior * np.logaddexp(0, of_good).mean()
        bad = web.T @ _curve(of_web) / len(web) - prior * (good.T @ _curve(of_good)) / len(good)
        # Below zero the risk of bad texts is overfitted: step back from it alone.
        return -prior * (good.T @ _curve(-of_good)) / len(good) + bad if bad_risk >= 0 else -bad

    return Model(centre, scale, _descend(gradient, good.shape[1]), prior)


def _sampled(docs: DataFrame, ids: DataFrame, sample: int) -> np.ndarray:
    """Features of the texts of at most ``sample`` of ``ids``, drawn by hash."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = with_features(texts).orderBy("doc_id").select("features").toPandas().features
    return np.array(rows.tolist(), float).reshape(-1, N_FEATURES)


def with_features(docs: DataFrame) -> DataFrame:
    added = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    return map_batches(docs, added, lambda b: [pa.array(list(features(b.column("text"))), pa.list_(pa.float64()))])


def learn(docs: DataFrame, good: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from at most ``sample`` texts of the ids in ``good`` and as many of all of ``docs``."""
    return fitted(_sampled(docs, good, sample), _sampled(docs, docs, sample))


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for likelier good texts."""
    added = T.StructType([T.StructField("score", T.DoubleType())])
    return map_batches(docs, added, lambda b: [pa.array(model.scores(features(b.column("text"))), pa.float64())])


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from good texts and unlabelled ones among four fifths of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = ~held_out(F.col("doc_id"))
    model = learn(docs.filter(known), read_table(spark, folder, "labels").filter(known & (F.col("quality") == 1)))
    scored = with_scores(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
