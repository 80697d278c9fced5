"""Groups of near-duplicate documents by MinHash bands, odd sketches and a full check.

1. Each text becomes its set of distinct word shingles.  Documents with
   equal sets form one class, so exact copies cost no comparisons.
2. A class's MinHash samples give bands of four; classes that share a band are
   candidates.  There are enough bands that a pair right at the threshold
   shares none at most once in a million.
3. All samples are folded into a 512-bit parity bitmap.  The population count
   of two bitmaps' XOR estimates their similarity; candidates clearly below the
   threshold (five standard errors) are dropped without touching their texts.
4. What remains falls into clusters.  Their full shingle sets are compared
   exactly, and only links that hold count.

Comparisons never leave a task as pairs: a task returns links that connect
what it found connected, at most one per document.  Buckets and clusters too
large for one task are cut into blocks and every two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import connected_components, settle
from starloom.llm.text import SPACED, map_batches, mix, read_table, set_aside, word_groups

SIMILARITY = 80  # per cent
SHINGLE = 5
SAMPLES, BAND_ROWS = 128, 4
SKETCH_BITS = 512
#: Members of a bucket, and bytes of shingles, that one task compares.
BUCKET_ROWS, CLUSTER_BYTES = 4096, 16 << 20

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(similarity: int) -> int:
    """Bands that a pair of ``similarity`` misses at most once in a million."""
    return min(SAMPLES // BAND_ROWS, ceil(log(1e-6) / log(1 - min(0.99, similarity / 100) ** BAND_ROWS)))


def most_odd_bits(similarity: int) -> int:
    """Most odd bits of two sketches' XOR that a pair of ``similarity`` may show."""
    s = similarity / 100
    low = s - 5.3 * (s * (1 - s) / SAMPLES) ** 0.5
    flips = 2 * SAMPLES * (1 - low)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)) + 1


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; fewer words are one run."""
    size = min(size, len(words))
    if not size:
        return words
    total = words[: len(words) - size + 1] + np.uint64(size)
    for k in range(1, size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[k: len(words) - size + 1 + k]
    return np.unique(mix(total))


def _sets(text: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for group in word_groups(text, SPACED, lower=True):
        at = group.rows()
        yield group.first, [_shingles(group.hashes[a:b], size) for a, b in zip(at[:-1], at[1:])]


def _keys(joined: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 128-bit key for each set, whatever its order."""
    return np.column_stack([np.add.reduceat(mix(joined ^ np.uint64(k)), starts) for k in (0x1234567, 0x89ABCDEF01)])


def _binary(rows: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Rows of 64-bit numbers as binary values; null where not ``valid``."""
    out = np.full(len(valid), None, object)
    out[valid] = [r.tobytes() for r in rows]
    return pa.array(out, pa.binary())


_SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])


def _signatures(batch: pa.RecordBatch, size: int, n_bands: int) -> list[pa.Array]:
    counts, keys, bands, sketches = [], [], [], []
    for _, sets in _sets(batch.column("text"), size):
        n = np.array([len(s) for s in sets])
        counts.append(n)
        full = [s for s in sets if len(s)]
        if not full:
            continue
        joined, starts = np.concatenate(full), np.concatenate(([0], np.cumsum(n[n > 0])[:-1]))
        keys.append(_keys(joined, starts))
        least = np.empty((SAMPLES, len(full)), np.uint64)
        for i, factor in enumerate(_FACTORS):
            np.minimum.reduceat(joined * factor, starts, out=least[i])
        band = np.zeros((n_bands, len(full)), np.uint64) + np.arange(n_bands, dtype=np.uint64)[:, None]
        for k in range(BAND_ROWS):
            band = mix(band * np.uint64(31) + least[k * n_bands: (k + 1) * n_bands])
        bands.append(band.T.view(np.int64))
        bit = mix(least + np.arange(SAMPLES, dtype=np.uint64)[:, None]) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
        flips = np.bincount((np.arange(len(full)) * SKETCH_BITS + bit.astype(np.int64)).ravel(), minlength=len(full) * SKETCH_BITS)
        sketches.append(np.packbits((flips & 1).astype(bool).reshape(len(full), SKETCH_BITS), axis=1))
    n = np.concatenate(counts)
    valid = n > 0
    if not valid.any():
        none = [pa.nulls(len(n), t) for t in (pa.binary(), pa.list_(pa.int64()), pa.binary())]
        return [pa.array(n, pa.int64()), *none]
    rows = iter(np.concatenate(bands))
    band = [next(rows) if v else None for v in valid]
    return [pa.array(n, pa.int64()), _binary(np.concatenate(keys), valid), pa.array(band, pa.list_(pa.int64())),
            _binary(np.concatenate(sketches), valid)]


def spanning_links(n: int, near: Callable[[int], np.ndarray], first: int = 0) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` connects among ``n`` rows.

    A row that has joined the first row's component before its turn needs no
    comparison: any two such rows are connected already.
    """
    own, links, main = np.arange(n), [], first
    for x in [first, *range(n)]:
        if x != first and own[x] == main or x == first and links:
            continue
        found = np.flatnonzero(near(x))
        labels, at = np.unique(own[found], return_index=True)
        other = labels != own[x]
        if other.any():
            links += [(x, int(found[i])) for i in at[other]]
            merged = np.append(labels, own[x])
            own[np.isin(own, merged)] = main if main in merged else own[x]
        if len(links) == n - 1:
            break
    return links


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches regrouped so that no run of equal (key, lo, hi) is cut,
    with the bounds of the runs."""
    held: list[pa.RecordBatch] = []

    def last(batch):
        return tuple(batch.column(c)[batch.num_rows - 1].as_py() for c in ("key", "lo", "hi"))

    def ready(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        columns = [table.column(c).to_numpy() for c in ("key", "lo", "hi")]
        new = np.flatnonzero(np.logical_or.reduce([x[1:] != x[:-1] for x in columns])) + 1
        return table, np.concatenate(([0], new, [table.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and last(held[-1]) == last(batch):
            held.append(batch)  # perhaps one long run
            continue
        table, bounds = ready([*held, batch])
        cut = int(bounds[-2])
        if cut:
            yield table.slice(0, cut).combine_chunks(), bounds[:-1]
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield ready(held)


def _words64(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as one array of 64-bit numbers and their bounds in it."""
    column = column.cast(pa.large_binary()).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]].view(np.uint64)
    return data, (offsets - offsets[0]) // 8


_LINK = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def _link_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
    both = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0], pa.int64()), pa.array(both[:, 1], pa.int64())], names=["a", "b"])


def _sketch_links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Candidates of each bucket that their sketches don't rule out."""
    for table, bounds in _runs(batches):
        ids = table.column("class_id").to_numpy()
        sketch = _words64(table.column("sketch"))[0].reshape(len(ids), -1)
        size, out = np.diff(bounds), []
        two = bounds[:-1][size == 2]
        close = np.bitwise_count(sketch[two] ^ sketch[two + 1]).sum(axis=1) <= most
        out.append(np.column_stack((ids[two], ids[two + 1]))[close])
        for a, n in zip(bounds[:-1][size > 2].tolist(), size[size > 2].tolist()):
            own = sketch[a: a + n]
            links = spanning_links(n, lambda x: np.bitwise_count(own ^ own[x]).sum(axis=1) <= most)
            if links:
                out.append(ids[a + np.array(links)])
        yield _link_batch(out)


def _exact_links(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Links of each cluster whose shingle sets are similar enough."""
    for table, bounds in _runs(batches):
        ids, out = table.column("class_id").to_numpy(), []
        values, at = _words64(table.column("shingles"))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a < 2:
                continue
            _, inverse = np.unique(values[at[a]: at[b]], return_inverse=True)
            starts, n = at[a:b] - at[a], np.diff(at[a: b + 1])
            often = np.bincount(inverse)

            def near(x):
                there = np.zeros(len(often), bool)
                there[inverse[starts[x]: starts[x] + n[x]]] = True
                both = np.add.reduceat(there[inverse], starts, dtype=np.int64)
                return 100 * both >= similarity * (n + n[x] - both)

            # The row with the most common shingles tends to be what the others were copied from.
            links = spanning_links(b - a, near, int(np.argmax(np.add.reduceat(often[inverse], starts) / n)))
            if links:
                out.append(ids[a + np.array(links)])
        yield _link_batch(out)


def _dealt(rows: DataFrame, blocks: str) -> DataFrame:
    """Rows by key; where a key has several blocks, once for each two blocks that meet."""
    own = F.pmod(F.xxhash64("class_id"), F.col(blocks))
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    met = met.withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")}).drop("own", "other", blocks)
    return met.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, shingle: int = SHINGLE,
                    bucket_rows: int = BUCKET_ROWS, cluster_bytes: int = CLUSTER_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``similarity`` per cent; ``kept`` marks the document that has it.  Texts
    without words are linked with nothing.  Rows without an id belong to their
    group but never name it, unless no row of the group has an id.
    """
    docs = docs.select("doc_id", "text")
    signed = settle(map_batches(docs, _SIGNATURE, lambda b: _signatures(b, shingle, bands_for(similarity))).drop("text"), "signatures")
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first(F.struct("bands", "sketch")).alias("s"))
    classes = settle(classes.select(F.monotonically_increasing_id().alias("class_id"), "set_key", "first_id", "n_shingles", "s.*"), "classes")

    buckets = classes.select("class_id", "sketch", F.explode("bands").alias("key"))
    members = buckets.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = buckets.join(members, "key").withColumn("blocks", F.ceil(F.col("members") / bucket_rows)).drop("members")
    most = most_odd_bits(similarity)
    likely = connected_components(_dealt(buckets, "blocks").mapInArrow(lambda b: _sketch_links(b, most), _LINK))

    members = likely.join(classes.select("class_id", "set_key", "first_id", "n_shingles"), likely.node == F.col("class_id"))
    members = settle(members.select("root", "class_id", "set_key", "first_id", "n_shingles"), "members")
    sizes = members.groupBy("root").agg(F.ceil(8 * F.sum("n_shingles") / cluster_bytes).alias("blocks"))
    wanted = members.drop("n_shingles").join(sizes, "root")
    field = T.StructType([T.StructField("own_key", T.BinaryType()), T.StructField("shingles", T.BinaryType())])
    # Texts meet their classes by a shuffle at every size; what is wanted grows with the input.
    texts = docs.hint("merge").join(wanted, docs.doc_id.eqNullSafe(wanted.first_id)).drop("doc_id", "first_id")
    full = map_batches(texts, field, lambda b: _full_sets(b, shingle))
    full = full.filter("own_key = set_key").select(F.col("root").alias("key"), "class_id", "shingles", "blocks")
    links = connected_components(_dealt(full, "blocks").mapInArrow(lambda b: _exact_links(b, similarity), _LINK))

    named = classes.select("class_id", "set_key", "first_id").join(links, F.col("class_id") == links.node, "left")
    named = named.withColumn("root", F.coalesce("root", "class_id"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "root").select("set_key", "component_id", F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _full_sets(batch: pa.RecordBatch, size: int) -> list[pa.Array]:
    keys, sets = [], []
    for _, found in _sets(batch.column("text"), size):
        for s in found:
            keys.append(_keys(s, np.zeros(1, np.int64))[0].tobytes() if len(s) else None)
            sets.append(s.tobytes())
    return [pa.array(keys, pa.binary()), pa.array(sets, pa.binary())]


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    found = near_duplicates(docs, **options).filter("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("often"))
    found = settle(found, "kept")
    docs, columns = set_aside(docs, "doc_id", "text")
    left = docs.hint("merge").join(found, docs.doc_id.eqNullSafe(found.kept_id))
    single = left.filter("often = 1").select(*columns)
    if found.filter("often > 1").isEmpty():
        return single
    # Ids that repeat: rows of one id and text are one document.
    return single.unionByName(left.filter("often > 1").dropDuplicates(["doc_id", "text"]).select(*columns))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other (three words, 85 per cent), and which one of each group stays."""
    return near_duplicates(read_table(spark, folder, "documents"), similarity=85, shingle=3)
