"""Words of whole texts, hashed for a batch at a time, and helpers for Arrow batches.

A word is a run of bytes that a table admits.  All separators used here are
ASCII, so bytes of longer UTF-8 characters always belong to words and texts
never need decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text worked on at once; a longer text is read in pieces cut between words.
PIECE = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but white space: space and \t \n \v \f \r.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, lower-case a-z and all characters beyond ASCII.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * PIECE)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            x = np.full(size, base, dtype=np.uint64)
            x[0] = 1
            made.append(np.cumprod(x, dtype=np.uint64))
        if n > 2 * PIECE:
            return made  # one enormous word; not worth keeping
        _POWERS[:] = made
    return _POWERS


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each row starts in them; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


@dataclass
class Words:
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch: how many
    each row has, and each word's hash and place in the batch's bytes."""

    first: int
    last: int
    counts: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        """Where each row's words start, with the end of the last."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def _words(data: np.ndarray, a: int, b: int, starts: np.ndarray, table: np.ndarray, lower: bool):
    """Words between bytes a and b, where no word crosses one of ``starts``."""
    low = LOWER[data[a:b]] if lower else data[a:b]
    inside = table[low]
    before = np.empty(len(inside), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = starts[(starts > a) & (starts < b)] - a
    before[cuts] = False
    after = np.empty(len(inside), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    begins, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _powers(len(low))
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(_CODES[low] * power[: len(low)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins]), begins + a, ends + a


def word_groups(column: pa.Array, table: np.ndarray, lower: bool) -> Iterator[Words]:
    """The words of every row, for groups of rows with about ``PIECE`` bytes."""
    data, offsets = string_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        last = min(last, rows)
        at, end, parts = int(offsets[row]), int(offsets[last]), []
        while at < end:
            stop = min(end, at + 2 * PIECE)
            while stop < end and table[LOWER[data[stop]] if lower else data[stop]]:
                stop += 1
            parts.append(_words(data, at, stop, offsets[row:last], table, lower))
            at = stop
        hashes, begins, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        places = np.searchsorted(begins, offsets[row: last + 1])
        yield Words(row, last, np.diff(places), hashes, begins, ends)
        row = last


def combined(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words from ``begins`` to ``ends``; 0 for empty runs."""
    power, inverse = _powers(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power[: len(hashes)], dtype=np.uint64)))
    return np.where(ends > begins, mix((sums[ends] - sums[begins]) * inverse[begins]), np.uint64(0))


@dataclass
class Lines:
    """The \\n-split lines of a group of rows: lines per row, each one's hash
    (its words alone; 0 if it has none) and its number of words."""

    counts: np.ndarray
    hashes: np.ndarray
    words: np.ndarray


def lines_of(group: Words, data: np.ndarray, offsets: np.ndarray) -> Lines:
    a, b = int(offsets[group.first]), int(offsets[group.last])
    breaks = np.flatnonzero(data[a:b] == 10) + a
    counts = np.diff(np.searchsorted(breaks, offsets[group.first: group.last + 1])) + 1
    row = np.repeat(np.arange(len(group.counts)), group.counts)
    words = np.bincount(np.searchsorted(breaks, group.begins) + row, minlength=len(breaks) + len(counts))
    ends = np.cumsum(words)
    return Lines(counts, combined(group.hashes, ends - words, ends), words)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of ``counts`` values each, as a list column."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values, kind))


def map_batches(df: DataFrame, added: StructType, make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``make`` derives from each Arrow batch.

    Columns of ``df`` whose names clash with added ones are replaced.
    """
    names = {f.name.lower() for f in added.fields}
    kept = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in names])
    schema = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *make(batch)], names=schema.names)

    return kept.mapInArrow(run, schema)


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns ``used`` and one that holds all others, whose names
    so can't clash with derived ones; and what brings back all columns of ``df``."""
    own = [c.lower() in used for c in df.columns]
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns) if not own[i]]
    packed = df.select(*[f"`{c}`" for c, kept in zip(df.columns, own) if kept], F.struct(F.lit(0).alias("none"), *others).alias("_aside"))
    return packed, [F.col(f"`{c}`") if own[i] else F.col("_aside")[f"c{i}"].alias(c) for i, c in enumerate(df.columns)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
