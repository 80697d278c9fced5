"""Score texts for toxicity with a weighted lexicon and an Aho-Corasick matcher.

Texts are folded first: lower case, look-alike letters of other scripts, and
digits or signs that stand for letters.  The lexicon holds words and word
beginnings that set toxic documents apart, weighted by their log-odds; it is
learned from one half of a bounded sample of labelled rows.  The matched
weight, alone and per word of the text, gives the score through a logistic
curve fitted to the other half.  Words inside an exception phrase don't count.

Only texts and ``toxic`` labels of the training rows are used.  Null and empty
texts match nothing and get the score of a text without matches.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import settle
from starloom.llm.text import map_batches, read_table

#: Labelled rows to learn from, and entries of the lexicon.
SAMPLE, ENTRIES = 20_000, 5_000
LEAST_DOCS, LEAST_ODDS = 5, 2.5
#: Harmless phrases around words that are otherwise insults.
EXCEPTIONS = ("clown fish", "class clown", "trash can", "trash bin", "white trash bag", "sore loser", "pond scum", "soap scum", "idiot proof")

#: Letters of other scripts and the Latin ones they look like.
HOMOGLYPHS = str.maketrans("аеорсухіјѕкмтвнԁɡαορνικτυ", "aeopcyxijskmtbhdgaopviktu")
#: Digits and signs and the letters they stand for before a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_STAND_IN = re.compile(r"[013457@$!]+(?=[^\W\d_])")
_LETTERS = re.compile(r"[^\W\d_]+")


def folded_words(text: str) -> list[str]:
    text = text.lower()
    if not text.isascii():
        if not unicodedata.is_normalized("NFKC", text):
            text = unicodedata.normalize("NFKC", text)
        text = text.translate(HOMOGLYPHS)
    return _LETTERS.findall(_STAND_IN.sub(lambda m: "".join(SUBSTITUTES[c] for c in m[0]), text))


def _terms(words: set[str]) -> set[str]:
    """Whole words, and the first five to eight letters of longer ones."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(5, 9) if len(w) >= n}


class Matcher:
    """Finds the lexicon's entries at the start of words."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            entry = f" {' '.join(folded_words(phrase))} "
            self.automaton.add_word(entry, (len(entry), None))
        for entry, weight in lexicon.items():
            self.automaton.add_word(entry, (len(entry), weight))
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float]:
        """Matched weight, and matched weight per hundred words, both damped."""
        words = folded_words(text)
        found: dict[int, float] = {}
        harmless = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} ") if words else ():
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in harmless))
        return float(np.log1p(total)), float(np.log1p(100 * total / max(1, len(words))))


@dataclass
class Model:
    lexicon: dict[str, float]
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def _fitted(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a little shrinkage."""
    x = np.column_stack((np.ones(len(features)), features)) if len(features) else np.zeros((0, 3))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w)
    return w


def _family(text: str) -> int:
    """The same for most copies of a text: the least hash among its long words."""
    words = {w for w in folded_words(text) if len(w) >= 12} or {text}
    return min(int.from_bytes(w.encode()[-16:], "little") * 0x9E3779B97F4A7C15 % ((1 << 61) - 1) for w in words)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, entries: int = ENTRIES) -> Model:
    """A model from at most ``sample`` rows of ``labels`` (doc_id, toxic), drawn by hash.

    Copies of a document count once, so that what they share isn't taken for a sign.
    """
    chosen = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    family = T.StructType([T.StructField("family", T.LongType())])
    rows = map_batches(rows, family, lambda b: [pa.array([_family(t or "") for t in b.column("text").to_pylist()], pa.int64())])
    rows = settle(rows.dropDuplicates(["family", "toxic"]).select("text", "toxic", (F.xxhash64("family") % 2 == 0).alias("first")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter(), Counter()]
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(_terms(set(folded_words(text or ""))))
        terms = [x for x in seen[0].keys() | seen[1].keys()]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([seen[k][x] for x in terms], pa.int64()) for k in (1, 0))],
                                         names=["term", "toxic", "clean"])

    half = rows.filter("first")
    n = {r.toxic: r["count"] for r in half.groupBy("toxic").count().collect()}
    terms = half.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "term string, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(F.col("toxic") >= LEAST_DOCS)
    odds = F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    best = terms.withColumn("odds", odds).filter(F.col("odds") >= LEAST_ODDS).orderBy(F.desc("toxic"), "term").limit(entries)
    lexicon = {r.term: r.odds for r in best.collect()}

    measured = _with_features(rows.filter("not first"), lexicon).select("features", "toxic").toPandas()
    features = np.array(measured.features.tolist()).reshape(-1, 2)
    return Model(lexicon, _fitted(features, measured.toxic.to_numpy(float)))


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared, matcher = docs.sparkSession.sparkContext.broadcast(lexicon), []

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        if not matcher:
            matcher.append(Matcher(shared.value))
        return [pa.array([matcher[0].features(t.as_py() or "") for t in batch.column("text")], pa.list_(pa.float64()))]

    return map_batches(docs, T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))]), make)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for likelier toxic texts."""
    bias, total, share = (float(w) for w in model.weights)
    raw = F.lit(bias) + F.lit(total) * F.col("features")[0] + F.lit(share) * F.col("features")[1]
    return _with_features(docs, model.lexicon).withColumn("score", 1 / (1 + F.exp(-raw))).drop("features")


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from labels of four fifths of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    scored = with_scores(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
