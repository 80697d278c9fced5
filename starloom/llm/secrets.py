"""Find credentials in texts, also where they are encoded.

Each text is scanned, then unwrapped: percent signs, Unicode and HTML escapes
are resolved, base64 runs decoded, compressed data inflated.  Every new layer
goes on a worklist and is scanned and unwrapped in turn until nothing new
appears; layers seen before are skipped, so data that contain themselves end.
A find is reported where its encoded form stands in the original text.

What credentials are written in is ASCII, so decoded bytes are read as they
are, whatever stands around them; bytes of UTF-16 text are read without zeros.
A base64 run can begin behind other characters of its alphabet, as in a path,
so it is decoded from each of its first four characters.  Wrapped over several
lines it is read as one run and also line by line.

Compressed data are found anywhere in a layer, member after member, and
inflated to their end in overlapping chunks.  Data that end early are scanned
as far as they go and counted in ``n_unopened``.  Null texts are empty, and
repeated rows are scanned each.
"""

from __future__ import annotations

import binascii
import hashlib
import html
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import map_batches, read_table

#: Bytes inflated and scanned at once, what two chunks have in common, and characters read at once.
CHUNK, OVERLAP, PIECE = 16 << 20, 1 << 16, 1 << 16

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|amp|lt|gt);")
#: Between lines of one base64 run; also a line break written as an escape.
_WRAP = re.compile(r"\r?\n[ \t]*|(?:\\r)?\\n")
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:(?:{_WRAP.pattern})[A-Za-z0-9+/_-]++)*+={{0,2}}")
_LEAST = 16
_PACKED = re.compile("\x1f\x8b\x08|x[\x01^\x9c\xda]")
#: Decoded bytes without any of these hold neither a credential nor another layer.
_HINT = re.compile(rb"[ -~\t\r\n]{12}|\x1f\x8b\x08|x[\x01^\x9c\xda]")
#: The shortest credential, and so the fewest zeros in one written as UTF-16.
_SHORTEST = 12

Span = tuple[int, int, int]  # start, kind, end
Place = Callable[[int, int], tuple[int, int]]


def base_spans(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        yield from ((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20)
    yield from ((m.start(), 2, m.end()) for m in _HEX.finditer(text))


def _plain(escape: str) -> str:
    """What an escape stands for; bytes become the characters of their numbers."""
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[1] == "u":
        return b"".join(bytes.fromhex(x) for x in escape.split("\\u")[1:]).decode("utf-16-be", "replace")
    return bytes.fromhex(escape.replace("%", "").replace("\\x", "")).decode("latin-1")


def _unescaped(text: str, place: Place) -> Iterator[tuple[str, Place]]:
    """The text with all escapes resolved; what lies between them maps exactly."""
    found = [(m.start(), m.end(), _plain(m[0])) for m in _ESCAPE.finditer(text)]
    if not found:
        return
    parts, old, at = [], [], 0
    for start, end, plain in found:
        parts += [text[at:start], plain]
        old += [(at, start, True), (start, end, False)]
        at = end
    parts.append(text[at:])
    old.append((at, len(text), True))
    new = [0, *accumulate(map(len, parts))]

    def outer(a: int, b: int) -> tuple[int, int]:
        i, j = bisect_right(new, a) - 1, bisect_right(new, b - 1) - 1
        return place(old[i][0] + (a - new[i]) * old[i][2], old[j][0] + b - new[j] if old[j][2] else old[j][1])

    yield "".join(parts), outer


def _mark(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _member(layer: str, start: int) -> Iterator[bytes | int | None]:
    """Chunks of the compressed data at ``start``, then where they end; None if they end early."""
    unpack, at = zlib.decompressobj(47), start
    try:
        while at < len(layer) and not unpack.eof:
            data, at = layer[at: at + PIECE].encode("latin-1"), at + PIECE
            while data and not unpack.eof:
                yield unpack.decompress(data, CHUNK)
                data = unpack.unconsumed_tail
    except (zlib.error, UnicodeEncodeError):
        yield None
        return
    yield min(at, len(layer)) - len(unpack.unused_data) if unpack.eof else None


def _member_end(layer: str, start: int) -> tuple[int | None, bool]:
    """Where the compressed data at ``start`` end (None: too early), and whether they hold enough for a credential."""
    end, size = None, 0
    for end in _member(layer, start):
        size += len(end) if isinstance(end, bytes) else 0
    return end, size >= _SHORTEST


def _inflated(layer: str, place: Place) -> Iterator[tuple[str | None, Place]]:
    """What compressed data anywhere in a layer hold, in chunks; None if they end early."""
    at = 0
    while m := _PACKED.search(layer, at):
        at = m.start() + 1
        end, found = _member_end(layer, m.start())
        if not found:
            continue
        where = place(m.start(), end or len(layer))
        fixed, held = lambda a, b, where=where: where, b""
        for part in _member(layer, m.start()):
            if isinstance(part, bytes):
                held += part
            if len(held) >= CHUNK or not isinstance(part, bytes):
                yield held.decode("latin-1"), fixed
                held = held[-OVERLAP:]
        if end is None:
            yield None, fixed
        else:
            at = end


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines of each base64 run; a line longer than the one before it starts another run."""
    for m in _BASE64.finditer(text):
        breaks = [x.span() for x in _WRAP.finditer(text, m.start(), m.end())]
        lines = list(zip([m.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), m.end()]))
        first = 0
        for i in range(2, len(lines)):
            if i - first > 1 and lines[i][1] - lines[i][0] > lines[i - 1][1] - lines[i - 1][0]:
                yield lines[first:i]
                first = i
        yield lines[first:]


def _bytes(run: str) -> bytes:
    return binascii.a2b_base64(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))


def _decoded(text: str, place: Place) -> Iterator[tuple[str, Place]]:
    """What base64 runs hold, from each place at which one can begin."""
    for run in _runs(text):
        packed = False
        for lines in [run] * (len(run) > 1) + [[x] for x in run if x[1] - x[0] >= _LEAST]:
            if packed:
                break  # lines of compressed data hold nothing alone
            joined = "".join(text[a:b] for a, b in lines).rstrip("=").translate({45: 43, 95: 47})
            begins = [0, *accumulate(b - a for a, b in lines)][:-1]
            for shift in range(4):
                data = _bytes(joined[shift:])
                if data.count(0) >= _SHORTEST:
                    whole = place(lines[0][0], lines[-1][1])
                    yield data.replace(b"\0", b"").decode("latin-1"), lambda a, b, whole=whole: whole
                if not _HINT.search(data):
                    continue
                plain = data.decode("latin-1")
                packed = packed or len(lines) > 1 and any(_member_end(plain, m.start())[0] for m in _PACKED.finditer(plain))

                def outer(a, b, lines=lines, begins=begins, shift=shift, n=len(joined)):
                    """The groups of four characters that hold a part; of a wrapped run, its lines."""
                    first, last = shift + a // 3 * 4, shift - (-b // 3) * 4
                    if len(lines) == 1:
                        return place(lines[0][0] + first, min(lines[0][0] + last, lines[0][1]))
                    i, j = (bisect_right(begins, x) - 1 for x in (first, min(last, n) - 1))
                    return place(lines[i][0], lines[j][1])

                yield plain, outer


def find_secrets(text: str) -> tuple[list[Span], list[Span], int]:
    """Spans found as the text stands, all spans, and data left unopened."""
    base = sorted(base_spans(text))
    every, unopened = set(base), 0
    seen, work = set(), [(text, lambda a, b: (a, b))]
    while work:
        layer, place = work.pop()
        for unwrap in (_unescaped, _decoded, _inflated):
            for inner, where in unwrap(layer, place):
                if inner is None:
                    unopened += 1
                    continue
                # The same content elsewhere is another find; the same at one place is a cycle.
                mark = (_mark(inner.encode("utf-8", "surrogatepass")), where(0, len(inner)))
                if inner != layer and mark not in seen:
                    seen.add(mark)
                    for a, kind, b in base_spans(inner):
                        start, end = where(a, b)
                        every.add((start, kind, end))
                    work.append((inner, where))
    return base, sorted(every), unopened


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


_FOUND = T.StructType([T.StructField(f"n_{k}", T.LongType()) for k in KINDS] + [
    T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType()), T.StructField("n_unopened", T.LongType())])


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with counts by kind of what stands in the open, and all spans
    as kind:start:end in code points."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text in batch.column("text"):
            base, every, unopened = find_secrets(text.as_py() or "")
            kinds = [k for _, k, _ in base]
            rows.append((*(kinds.count(i) for i in range(3)), spans_text(base), spans_text(every), unopened))
        return [pa.array(c, pa.string() if f.dataType == T.StringType() else pa.int64()) for c, f in zip(zip(*rows), _FOUND)]

    return map_batches(docs, _FOUND, make)


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, a digest of the plain finds, and all spans."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_unopened")
