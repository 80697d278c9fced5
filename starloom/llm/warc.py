"""Write web pages as WARC archives and read them back in sequence.

Every record is a gzip member of its own.  Of pages with equal payloads the one
with the largest id is stored as a response; the others become revisit records
that name it.  The reader inflates step by step, takes each record by its
content length and checks its digests.

A task writes archives under names of its own and the manifest lists those of
tasks that finished.  Null html is an empty payload.  Pages without an id keep
none.  Repeated rows with the largest id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import settle
from starloom.llm.text import read_table
from starloom.llm.token_files import file_system
from starloom.session import scratch_path

#: Compressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
_CHUNK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
    } | ({"WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": _REVISIT} if revisit else {}) | {
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(text.encode() + block + b"\r\n\r\n") + pack.flush()


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def members(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """Inflated chunks of one gzip member after the other; each is to be read to its end."""
    rest = source.read(_CHUNK)
    while rest:
        unpack = zlib.decompressobj(31)

        def chunks():
            nonlocal rest
            while not unpack.eof:
                if not rest and not (rest := source.read(_CHUNK)):
                    raise ValueError("the archive ends inside a record")
                out = unpack.decompress(rest, _CHUNK)
                rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
                if out:
                    yield out

        yield chunks()
        rest = rest or source.read(_CHUNK)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, framed by content length and checked."""
    for chunks in members(source):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(chunks)
        lines = bytes(data[:end]).decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        del data[: end + 4]
        length = int(headers["Content-Length"])
        for chunk in chunks:
            data += chunk
        if lines[0] != "WARC/1.1" or data[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is framed wrongly")
        block = bytes(data[:length])
        if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"record {headers['WARC-Record-ID']} fails its digest")
        yield Record(headers, block)


def _described(found: Record) -> dict:
    http, _, payload = found.block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, named = found.headers["WARC-Type"], found.headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or digest(payload) != named):
        raise ValueError(f"payload of {found.headers['WARC-Record-ID']} fails its digest")
    return {"page_id": _page_id(found.headers["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": named,
            "record_type": kind, "refers_to": _page_id(found.headers.get("WARC-Refers-To"))}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record per page to ``folder``; returns the archives' manifest (path, n_records).

    Payloads under ``least_bytes`` are always stored in full.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sum", F.sha2("html", 256))
    newest = pages.groupBy("sum").agg(F.max("page_id").alias("newest"))
    told = pages.hint("merge").join(newest, "sum").withColumn(
        "revisit", ~F.col("page_id").eqNullSafe(F.col("newest")) & (F.octet_length("html") >= least_bytes)).drop("sum")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, n, size, done = None, "", 0, 0, []
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, newest, revisit = (c[row].as_py() for c in batch.columns)
                if out is None:
                    path, n, size = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    fs, local = file_system(path)
                    fs.create_dir(local.rpartition("/")[0])
                    out = fs.open_output_stream(local, compression=None)
                data = record(page_id, url, html.encode(), newest, revisit, date)
                out.write(data)
                n, size = n + 1, size + len(data)
                if size >= archive_bytes:
                    out.close()
                    out = done.append((path, n))
        if out is not None:
            out.close()
            done.append((path, n))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "n_records"])

    return settle(told.mapInArrow(run, "path string, n_records long"), "warc-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema = pa.schema([(c, pa.string() if k == "string" else pa.int64()) for c, k in (x.split() for x in kinds.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, local = file_system(path)
                held = []
                with fs.open_input_stream(local, compression=None) as source:
                    for found in read_records(source):
                        held.append(_described(found))
                        if len(held) == 5000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(run, kinds)


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records read back."""
    return read_archives(write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "warc")))
