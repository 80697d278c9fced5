"""Token files: a corpus as Huffman-coded ids, in order of doc_id or as stored, and back.

Texts are sorted by id, or keep the files and the order in which they are
stored, as a mix of sources must.  They are tokenized once; ids are counted over the whole
corpus; then every sorted part becomes one file under one code.  A file is

    magic, code table (zlib), then sections of whole documents:
    numbers of documents, tokens, checkpoints and packed bytes; doc_ids, flags
    for missing ids, document lengths, checkpoints, packed bits, their CRC-32

A checkpoint is the bit at which every 256th token starts, so a reader can
begin at any of them.  A task writes under a name of its own and the manifest
lists what finished, so lost or repeated tasks leave nothing half-read.

Null texts are empty documents: they hold the end id alone.  Missing ids come
first and stay null; rows with equal ids are ordered by a hash of their text.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm import tokenizer
from starloom.llm.components import settle
from starloom.llm.huffman import Code, code_lengths
from starloom.llm.text import read_table
from starloom.session import scratch_path

MAGIC = b"TOKHUF1\n"
SECTION_TOKENS = 1 << 19
END_ID = 2


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``uri`` and the path in it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri) if ":" in uri else f"file://{uri}")


def _token_type(size: int) -> type:
    return np.uint16 if size <= 1 << 16 else np.uint32


def part_number(file: str) -> int:
    """Where Spark put ``file`` among the files of its write."""
    found = re.search(r"part-(\d+)[^/]*$", file)
    return int(found[1]) if found else 0


def _by_id(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text", F.lit(True).alias("ends")).withColumn("tie", F.xxhash64("text"))
    return rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")


def _as_stored(docs: DataFrame) -> DataFrame:
    """Rows in the files and the order they were read from; ``ends`` tells whether a row ends its document."""
    files = 1 + max(map(part_number, docs.inputFiles()), default=0)
    number = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("int")
    ends = F.coalesce(F.char_length("text") >= F.col("n_chars"), F.lit(True)) if "n_chars" in docs.columns else F.lit(True)
    rows = docs.select("doc_id", "text", ends.alias("ends"), F.coalesce(number, F.lit(0)).alias("file"), F.monotonically_increasing_id().alias("place"))
    return rows.repartitionById(files, "file").sortWithinPartitions("place").drop("file", "place")


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int | None, as_stored: bool = False) -> DataFrame:
    """(doc_id, ids) in their order over all parts; ids as little-endian numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer.load(tokenizer_path)
        kind, end = _token_type(bpe.size), [] if end_id is None else [end_id]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = zip(part.column("text").to_pylist(), part.column("ends").to_pylist())
                ids = [np.append(bpe.encode(t or ""), end if ends else []).astype(kind).tobytes() for t, ends in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = _as_stored(docs) if as_stored else _by_id(docs)
    return settle(rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType())])), "token-ids", compression="zstd")


def _count_ids(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        column = batch.column("ids")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
        if offsets[-1] > offsets[0]:
            total += np.bincount(np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]].view(_token_type(size)), minlength=size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])


def _write_section(out: BinaryIO, code: Code, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
    joined = np.concatenate(ids)
    packed, checkpoints = code.encode(joined)
    body = b"".join((np.array([i or 0 for i in doc_ids], "<i8").tobytes(), np.array([i is None for i in doc_ids], np.uint8).tobytes(),
                     np.array([len(x) for x in ids], "<u4").tobytes(), checkpoints.astype("<u8").tobytes(), packed.tobytes()))
    out.write(struct.pack("<5Q", len(doc_ids), len(joined), len(checkpoints), len(packed), zlib.crc32(body)) + body)


def write_file(out: BinaryIO, code: Code, docs: Iterator[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Writes documents in the order given; returns how many there were and their tokens."""
    table = zlib.compress(code.lengths.tobytes())
    out.write(MAGIC + struct.pack("<2I", len(code.lengths), len(table)) + table)
    doc_ids, held, size, n_docs, n_tokens = [], [], 0, 0, 0
    for doc_id, ids in docs:
        doc_ids.append(doc_id)
        held.append(ids)
        size, n_docs, n_tokens = size + len(ids), n_docs + 1, n_tokens + len(ids)
        if size >= SECTION_TOKENS:
            _write_section(out, code, doc_ids, held)
            doc_ids, held, size = [], [], 0
    if held:
        _write_section(out, code, doc_ids, held)
    return n_docs, n_tokens


def read_file(source: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a file, in its order, section by section."""
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    size, packed = struct.unpack("<2I", source.read(8))
    code = Code(np.frombuffer(zlib.decompress(source.read(packed)), np.uint8, size))
    while head := source.read(40):
        n_docs, n_tokens, n_checks, n_bytes, crc = struct.unpack("<5Q", head)
        body = source.read(13 * n_docs + 8 * n_checks + n_bytes)
        if zlib.crc32(body) != crc:
            raise ValueError("damaged section in a token file")
        doc_ids, missing = np.frombuffer(body, "<i8", n_docs), np.frombuffer(body, np.uint8, n_docs, 8 * n_docs)
        lengths = np.frombuffer(body, "<u4", n_docs, 9 * n_docs)
        checks = np.frombuffer(body, "<u8", n_checks, 13 * n_docs)
        ids = code.decode(np.frombuffer(body, np.uint8, n_bytes, 13 * n_docs + 8 * n_checks), checks, n_tokens)
        ends = np.cumsum(lengths, dtype=np.int64)
        for doc_id, none, a, b in zip(doc_ids.tolist(), missing.tolist(), (ends - lengths).tolist(), ends.tolist()):
            yield (None if none else doc_id), ids[a:b]


_MANIFEST = "part long, path string, n_docs long, n_tokens long"


def write_corpus(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = END_ID, as_stored: bool = False) -> DataFrame:
    """Writes token files to ``folder``; returns their manifest (part, path, n_docs, n_tokens).

    With ``as_stored``, each stored file of ``docs`` becomes one token file with
    its rows in their order.  A row whose text is shorter than its ``n_chars``
    goes on in a later row, so no end id follows it.
    """
    spark = docs.sparkSession
    tokens, size = tokenized(docs, tokenizer_path, end_id, as_stored), tokenizer.load(tokenizer_path).size
    counts = np.zeros(size, np.int64)
    for row in tokens.mapInArrow(lambda b: _count_ids(b, size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    shared = spark.sparkContext.broadcast(code_lengths(counts))
    parts = sorted(tokens.inputFiles(), key=part_number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                fs, source = file_system(row["source"])
                to, path = file_system(f"{folder}/tokens-{row['part']:05d}-{uuid.uuid4().hex[:8]}.huf")
                to.create_dir(path.rpartition("/")[0])
                with fs.open_input_file(source) as f, to.open_output_stream(path) as out:
                    rows = ((i.as_py(), np.frombuffer(x.as_buffer(), _token_type(size)))
                            for b in pq.ParquetFile(f).iter_batches(2000) for i, x in zip(b.column(0), b.column(1)))
                    n_docs, n_tokens = write_file(out, code, rows)
                name = f"{folder}/{path.rpartition('/')[2]}"
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "path": name, "n_docs": n_docs, "n_tokens": n_tokens}])

    files = spark.createDataFrame(list(enumerate(parts)), "part long, source string").repartition(max(1, len(parts)))
    return settle(files.mapInArrow(run, _MANIFEST), "token-manifest")


def read_corpus(manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it; the window behind it
    has one row per file.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start")).repartition(max(1, manifest.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = file_system(row["path"])
                at, out = row["start"], []
                with fs.open_input_stream(path) as source:
                    for doc_id, ids in read_file(source):
                        out.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        at += len(ids)
                        if len(out) == 10_000:
                            yield _rows(out)
                            out = []
                yield _rows(out)

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def run_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token files and lists what they hold."""
    docs = read_table(spark, folder, "documents")
    return read_corpus(write_corpus(docs, tokenizer_path or tokenizer.default_path(), scratch_path(spark, "token-files")))

