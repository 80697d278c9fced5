"""Quality rules on words and on lines that a host repeats on many pages.

A line is known by its host and the hash of its words, letters A-Z lowered.
A line in more than ``MOST_DOCS`` different texts of one host is boilerplate.
Boilerplate lines are removed, and a document that loses more than half of its
words is rejected, whatever share of it is left.

Exact copies count as one text.  Near copies are different texts, so a large
group of them is rejected like pages of one template.  Where deduplication
follows, ``near_copies_once`` counts them once, too, and leaves it to choose
which of them stays; they are looked for among the documents that would be
rejected.

The texts are read three times (count lines, count them without copies, apply
the rules).  Only line hashes are shuffled, summed before they move, and the
texts among which near copies are looked for.
A set of frequent lines is broadcast up to a fixed number; a larger one meets
the documents' line hashes in a salted join instead, with the same result.

Null and empty texts have no words and fail the base rules.  Rows without a
host count as one host.  Repeated rows are separate documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import settle
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.text import SPACED, lines_of, lists, map_batches, mix, read_table, set_aside, string_bytes, word_groups

MIN_WORDS = 50
MOST_REPEATED = 50  # per cent of words in repeated windows
MOST_DOCS = 10
MOST_LOST = 0.5
#: Most line hashes to broadcast; more are joined.
MOST_SHARED = 2_000_000
#: Tasks among which a joined line's documents are spread.
SALTS = 64

_LINES = T.StructType([
    T.StructField("line_keys", T.ArrayType(T.LongType())), T.StructField("line_words", T.ArrayType(T.LongType())),
    T.StructField("line_marks", T.ArrayType(T.BooleanType()))])
_COUNTS = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


def _among(own: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own if len(known) else np.zeros(len(own), bool)


def _with_lines(docs: DataFrame, host: str, marked: DataFrame | None = None, counts: bool = False, most_shared: int = MOST_SHARED) -> DataFrame:
    """Adds each line's key (0: no words), its number of words, and whether its
    key is in ``marked`` (one column); with ``counts``, also the text's counts."""
    joined = marked is not None and marked.count() > most_shared
    known = np.zeros(0, np.int64) if marked is None or joined else np.sort(marked.toArrow().column(0).to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = string_bytes(batch.column("text"))
        hosts = batch.column("_host").to_numpy().view(np.uint64)
        found = [lines_of(g, data, offsets) for g in word_groups(batch.column("text"), SPACED, lower=True)]
        n, keys, words = (np.concatenate([getattr(x, name) for x in found]) for name in ("counts", "hashes", "words"))
        keys = np.where(keys, mix(keys ^ np.repeat(hosts, n)), np.uint64(0)).view(np.int64)
        lines = [lists(keys, n, pa.int64()), lists(words, n, pa.int64()), lists(_among(keys, shared.value), n, pa.bool_())]
        return lines + (_counts(batch) if counts else [])

    added = T.StructType(_LINES.fields + (_COUNTS.fields if counts else []))
    lined = map_batches(docs.withColumn("_host", F.xxhash64(host)), added, make).drop("_host")
    return _marked_by_join(lined, marked) if joined else lined


def _marked_by_join(lined: DataFrame, marked: DataFrame) -> DataFrame:
    """``lined`` with ``line_marks`` for any number of marked keys.

    Rows with equal lines have equal marks, so a hash of its lines stands for a
    row.  Should two rows share one, each still looks up its own lines only.
    """
    lined = lined.withColumn("_row", F.xxhash64("line_keys"))
    own = lined.select("_row", F.explode(F.array_distinct("line_keys")).alias("key")).filter("key != 0").distinct()
    own = own.withColumn("salt", F.pmod("_row", F.lit(SALTS)))
    salted = marked.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    found = own.hint("merge").join(salted, ["key", "salt"]).groupBy("_row").agg(F.collect_set("key").alias("_found"))

    def of_rows(column: pa.Array) -> np.ndarray:
        """A list column's keys, told apart by row."""
        n = column.value_lengths().fill_null(0).to_numpy()
        return mix(column.flatten().to_numpy().view(np.uint64) ^ np.repeat(mix(np.arange(1, len(n) + 1, dtype=np.uint64)), n))

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        keys = batch.column("line_keys")
        return [lists(_among(of_rows(keys), np.sort(of_rows(batch.column("_found")))), keys.value_lengths().to_numpy(), pa.bool_())]

    both = lined.hint("merge").join(found, "_row", "left").drop("_row")
    return map_batches(both, T.StructType([_LINES["line_marks"]]), make).drop("_found")


def _marked_words() -> Column:
    return F.aggregate(F.zip_with("line_words", "line_marks", lambda n, m: F.when(m, n).otherwise(0)), F.lit(0).cast("long"), lambda a, n: a + n)


def boilerplate_lines(docs: DataFrame, host: str = "source", most_docs: int = MOST_DOCS, most_lost: float = MOST_LOST,
                      most_shared: int = MOST_SHARED, near_copies_once: bool = False) -> DataFrame:
    """Keys of lines in more than ``most_docs`` different texts of a host."""
    docs = docs.select("text", host)
    each = _with_lines(docs, host).select(F.explode(F.array_distinct("line_keys")).alias("key")).filter("key != 0")
    frequent = settle(each.groupBy("key").count().filter(F.col("count") > most_docs).select("key"), "frequent-lines")
    marked = _with_lines(docs, host, frequent, most_shared=most_shared).filter(F.exists("line_marks", lambda m: m))
    total = F.aggregate("line_words", F.lit(0).cast("long"), lambda a, n: a + n)
    keys = F.array_distinct(F.transform(F.filter(F.arrays_zip("line_keys", "line_marks"), lambda x: x.line_marks), lambda x: x.line_keys))
    # Only texts that would be rejected are kept here, to look for near copies among them.
    text = F.when(_marked_words() > most_lost * total, F.col("text")) if near_copies_once else F.lit(None).cast("string")
    marked = settle(marked.select(F.xxhash64("text").alias("content"), text.alias("text"), keys.alias("keys")), "marked")
    found = marked.select("content", F.explode("keys").alias("key")).distinct()
    depleted = marked.filter("text is not null").select(F.col("content").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    if near_copies_once and not depleted.isEmpty():
        copies = near_duplicates(settle(depleted, "depleted")).filter("not kept").select(F.col("doc_id").alias("content"), "component_id")
        found = found.join(copies, "content", "left").select(F.coalesce("component_id", "content").alias("content"), "key").distinct()
    return settle(found.groupBy("key").count().filter(F.col("count") > most_docs).select("key"), "boilerplate")


_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_FIRST_BYTE = (_CODES < 0x80) | (_CODES >= 0xC0)
_NOT_BREAK = _CODES != 10


def _counts(batch: pa.RecordBatch) -> list[pa.Array]:
    text = batch.column("text")
    data, offsets = string_bytes(text)
    out = []
    for words, lines in zip(word_groups(text, SPACED, lower=False), word_groups(text, _NOT_BREAK, lower=False), strict=True):
        n = len(words.counts)
        a, edges = int(offsets[words.first]), offsets[words.first: words.last + 1] - offsets[words.first]
        raw = data[a: a + int(edges[-1])]

        def per_row(flags):
            sums = np.concatenate(([0], np.cumsum(flags)))
            return sums[edges[1:]] - sums[edges[:-1]]

        row = np.repeat(np.arange(n), words.counts)
        # Windows of three words, told apart by row, found twice or more.
        window = words.hashes[:-2] * np.uint64(3) + mix(words.hashes[1:-1] * np.uint64(5) + mix(words.hashes[2:]))
        whole = row[:-2] == row[2:]
        _, which, often = np.unique(mix(window + row[:-2].astype(np.uint64))[whole], return_inverse=True, return_counts=True)
        again = np.zeros(len(row), bool)
        for k in range(3):
            again[np.flatnonzero(whole)[often[which] > 1] + k] = True
        # Lines with a word that repeat an earlier line of their row.
        line_row = np.repeat(np.arange(n), lines.counts)
        spoken = np.searchsorted(words.begins, lines.ends) > np.searchsorted(words.begins, lines.begins)
        _, first = np.unique(np.column_stack((line_row[spoken].astype(np.uint64), lines.hashes[spoken])), axis=0, return_index=True)
        repeated = np.bincount(line_row[spoken], minlength=n) - np.bincount(line_row[spoken][first], minlength=n)
        out.append((words.counts, per_row(_FIRST_BYTE[raw] & SPACED[raw]), per_row(_SYMBOL[raw]), repeated, np.bincount(row[again], minlength=n)))
    return [pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)]


def judged(docs: DataFrame, host: str = "source", most_lost: float = MOST_LOST, most_shared: int = MOST_SHARED, **limits) -> DataFrame:
    """``docs`` with word counts, ``line_marks`` (boilerplate lines), ``base_failed`` and ``kept``."""
    lines = boilerplate_lines(docs, host, most_lost=most_lost, most_shared=most_shared, **limits)
    marked = _with_lines(docs, host, lines, counts=True, most_shared=most_shared)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return marked.withColumn("base_failed", failed).withColumn("kept", ~failed & (_marked_words() <= most_lost * F.col("n_words")))


def keep_good(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """Documents that pass, without their boilerplate lines; ``n_chars``, if there, follows the text."""
    docs, columns = set_aside(docs, "text", "n_chars", host.lower())
    good = judged(docs, host, **options).filter("kept")
    cut = F.exists("line_marks", lambda m: m)
    lines = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.get("line_marks", i))
    good = good.withColumn("text", F.when(cut, F.array_join(lines, "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        good = good.withColumn("n_chars", F.when(cut, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return good.select(*columns)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document, and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judged(docs).select("doc_id", *_COUNTS.names, "base_failed", "kept")
