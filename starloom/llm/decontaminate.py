"""Find and remove passages of benchmark items in training documents.

Every window of ten consecutive words of an item (a shorter item is one
window) goes into a hash set that is broadcast; documents are scanned in
place, without a shuffle.  A hit is compared word by word with the item before
it counts.  A benchmark too large for one broadcast is scanned in blocks of
bounded size, one after the other, with the same result; after every few
blocks what was found is written and their broadcasts are freed.

Null or empty texts have no words and no hits.  Items without an id still mark
words but are not listed.  Repeated rows are judged each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import settle
from starloom.llm.text import ALNUM, map_batches, mix, read_table, set_aside, string_bytes, word_groups

WINDOW = 10
#: Bytes of benchmark text in one broadcast, and broadcasts held at once.
BLOCK_BYTES, BLOCKS_HELD = 8 << 20, 4

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FILTER_BITS = 22


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k: n + k]
    return mix(total)


class WindowSet:
    """The windows of some items, found by hash and confirmed by their words."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.ids, texts = [], []
        for item, text in items:
            self.ids.append(item)
            texts.append(text or "")
        self.words = [words_of(t.encode()) for t in texts]
        found: dict[int, list] = {}
        for group in word_groups(pa.array(texts, pa.string()), ALNUM, lower=True):
            at = group.rows()
            for i, n in enumerate(group.counts):
                if n:
                    length = min(window, int(n))
                    keys = _window_hashes(group.hashes[at[i]: at[i + 1]], length)
                    place = np.column_stack((np.full(len(keys), group.first + i), np.arange(len(keys))))
                    found.setdefault(length, []).append((keys, place))
        self.by_length = {}
        for length, parts in found.items():
            keys, places = np.concatenate([k for k, _ in parts]), np.concatenate([p for _, p in parts])
            order = np.argsort(keys, kind="stable")
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[length] = (keys[order], places[order].astype(np.int32), bits)

    def candidates(self, hashes: np.ndarray):
        """(length, first word, hash) of runs whose hash is in the set."""
        for length, (keys, _, bits) in self.by_length.items():
            own = _window_hashes(hashes, length)
            at = np.flatnonzero(bits[own >> np.uint64(64 - _FILTER_BITS)])
            at = at[keys[np.minimum(np.searchsorted(keys, own[at]), len(keys) - 1)] == own[at]]
            for i, key in zip(at.tolist(), own[at]):
                yield length, i, key

    def confirm(self, length: int, key: np.uint64, raw: bytes) -> frozenset[int]:
        """Items that hold exactly the words of ``raw`` as a window."""
        keys, places, _ = self.by_length[length]
        words = words_of(raw)
        lo, hi = np.searchsorted(keys, key), np.searchsorted(keys, key, "right")
        return frozenset(i for i, j in places[lo:hi].tolist() if self.words[i][j: j + length] == words)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping (first word, end word, first byte, end byte) spans joined."""
    out: list[list[int]] = []
    for s in sorted(spans):
        if out and s[0] < out[-1][1]:
            if s[1] > out[-1][1]:
                out[-1][1], out[-1][3] = s[1], s[3]
        else:
            out.append(list(s))
    return out


_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    A span is (first word, end word, first byte, end byte) of words that a
    benchmark window covers; items are their ids, sorted as strings.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, held = max(1, -(-size // block_bytes)), []
    for block in range(blocks):
        if len(held) == BLOCKS_HELD:
            docs = settle(docs, "passages")
            while held:
                held.pop().destroy()
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        shared = spark.sparkContext.broadcast(WindowSet(part.collect(), window))
        held.append(shared)
        docs = map_batches(docs.withColumnsRenamed({"hit_spans": "_spans_before", "hit_items": "_items_before"}) if block else docs,
                           _FOUND, lambda batch, shared=shared, later=block > 0: _scan(batch, shared.value, later))
        docs = docs.drop("_spans_before", "_items_before") if block else docs
    return docs


def _scan(batch: pa.RecordBatch, windows: WindowSet, later: bool) -> list[pa.Array]:
    text = batch.column("text")
    data, offsets = string_bytes(text)
    counts: list[int] = []
    spans = batch.column("_spans_before").to_pylist() if later else [[] for _ in range(len(text))]
    items = [set(x) for x in batch.column("_items_before").to_pylist()] if later else [set() for _ in range(len(text))]
    known: dict[tuple[int, bytes], frozenset[int]] = {}
    for group in word_groups(text, ALNUM, lower=True):
        counts += group.counts.tolist()
        at = group.rows()
        for length, i, key in windows.candidates(group.hashes):
            row = int(np.searchsorted(at, i, "right")) - 1
            if i + length > at[row + 1]:
                continue  # it runs into the next document
            a, b = int(group.begins[i]), int(group.ends[i + length - 1])
            raw = data[a:b].tobytes()
            if (length, raw) not in known:
                if len(known) > 100_000:
                    known.clear()
                known[length, raw] = windows.confirm(length, key, raw)
            if found := known[length, raw]:
                word, start = i - int(at[row]), int(offsets[group.first + row])
                spans[group.first + row].append([word, word + length, a - start, b - start])
                items[group.first + row].update(windows.ids[x] for x in found)
    return [pa.array(counts, pa.int64()), pa.array([_merged(x) for x in spans], pa.list_(pa.list_(pa.int64()))),
            pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))]


def cut_passages(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5, window: int = WINDOW) -> DataFrame:
    """Documents without the benchmark's passages, in the columns of ``docs``.

    A document is dropped when passages hold more than ``drop_share`` of its
    words; from others the passages alone are cut.  ``n_chars``, if there, is
    set anew for texts that were cut.
    """
    docs, columns = set_aside(docs, "text", "n_chars")
    marked = find_passages(docs, benchmark, window)
    covered = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    kept = marked.filter((F.size("hit_spans") == 0) | (covered <= drop_share * F.col("n_words")))
    body = F.encode("text", "UTF-8")
    ends = F.transform("hit_spans", lambda s: s[3])
    # What lies between one passage's end and the next one's start, and after the last.
    gaps = F.transform(F.concat(F.array(F.lit(0).cast("long")), ends), lambda at, i: F.decode(F.substring(
        body, (at + 1).cast("int"), (F.coalesce(F.get(F.transform("hit_spans", lambda s: s[2]), i), F.octet_length("text").cast("long")) - at).cast("int")), "UTF-8"))
    cut = F.size("hit_spans") > 0
    kept = kept.withColumn("text", F.when(cut, F.concat_ws("", gaps)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(cut, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return kept.select(*columns)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items."""
    marked = find_passages(docs.select("doc_id", "text"), benchmark, window)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
