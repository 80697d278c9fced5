"""Count the tokens of whole texts without encoding most of them.

A text's tokens are the sum of its pre-tokens' tokens, and few distinct
pre-tokens make up most of any corpus.  ``SAMPLE`` texts are enough to know
them; their lengths form a compact table that is broadcast.  Every pre-token of
every text is then looked up: first there, then in the worker's own cache, and
encoded when both miss, so no pre-token is ever shuffled.  The table only saves
time; counts are exact whatever it holds.

Null and empty texts have no tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm import tokenizer
from starloom.llm.text import map_batches, read_table

#: Texts to learn the frequent pre-tokens from, and pre-tokens in the broadcast table and in a worker's cache.
SAMPLE, TABLE, CACHE = 2_000, 50_000, 500_000
#: Pre-tokens of so many characters are rare and take room, so they aren't remembered.
LONGEST = 100
MOST_TOKENS = 512


def _splitters(special: list[str]):
    """Functions that cut a text at special strings, and a part into pre-tokens."""
    import regex

    known = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    return regex.compile(f"({known})").split if special else lambda text: [text], regex.compile(tokenizer.PRE_TOKEN).findall


class Lengths(dict):
    """Tokens per pre-token: the shared table, then what this worker has met."""

    def __init__(self, path: str, table: list[tuple[str, int]]):
        super().__init__(table)
        self.bpe, self.shared, self.most = tokenizer.load(path), table, CACHE + len(table)
        self.parts, self.pre_tokens = _splitters(list(self.bpe.special))

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(self.shared)
        n = len(self.bpe.encode(piece))
        if len(piece) < LONGEST:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        total, look = 0, self.__getitem__
        for part in self.parts(text):
            if part in self.bpe.special:
                total += 1
            else:
                for piece in tokenizer.pieces(part):
                    total += sum(map(look, self.pre_tokens(piece)))
        return total


def frequent_pre_tokens(docs: DataFrame, table: int = TABLE, sample: int = SAMPLE) -> list[str]:
    """The most frequent pre-tokens of about ``sample`` texts, drawn by hash and counted where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokens, seen = _splitters([])[1], Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in tokenizer.pieces(text.as_py() or ""):
                    seen.update(x for x in pre_tokens(piece) if len(x) < LONGEST)
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["piece", "n"])

    draw = F.pmod(F.xxhash64("row"), F.lit(max(1, docs.count())))
    drawn = docs.select("text", F.monotonically_increasing_id().alias("row")).filter(draw < sample).select("text")
    total: Counter[str] = Counter()
    for r in drawn.mapInArrow(run, "piece string, n long").collect():
        total[r.piece] += r.n
    return [x for x, _ in total.most_common(table)]


def with_token_counts(docs: DataFrame, path: str, table: int = TABLE) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text``."""
    bpe = tokenizer.load(path)
    shared = docs.sparkSession.sparkContext.broadcast([(x, len(bpe.encode(x))) for x in frequent_pre_tokens(docs, table)])
    lengths: list[Lengths] = []

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        if not lengths:
            lengths.append(Lengths(path, shared.value))
        n_bytes, n_tokens = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for i, text in enumerate(batch.column("text")):
            text = text.as_py() or ""
            n_bytes[i], n_tokens[i] = len(text.encode()), lengths[0].count(text)
        return [pa.array(n_bytes), pa.array(n_tokens)]

    return map_batches(docs, T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]), make)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path or tokenizer.default_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))
