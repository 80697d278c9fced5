"""Drop lines that many documents share, in DataFrame operations alone.

A line counts by the hash of its key: white space stripped at both ends, A-Z
lowered.  Each document gives a key once; keys are summed per key and salt
first, so a line found everywhere arrives as a few rows.  These are range-
partitioned by hash and sorted by document, and the first row of each hash
names the document that keeps the line (the largest id).  What comes back per
document is a bitmap of the lines to drop, 64 lines a number without trailing
zeros, never text.

Null and empty texts are one empty line.  Repeated rows count as documents of
their own; all rows of the keeping id keep the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import settle
from starloom.llm.text import read_table, set_aside

LEAST_CHARS = 40
LEAST_DOCS = 5
SALTS = 16

_BLANK = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _key(line: Column) -> Column:
    """Hash of a line's key; null for keys that are too short to count."""
    bare = F.btrim(line, F.lit(_BLANK))
    # Plain ASCII has a fast way to the same letters.
    lowered = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))
    return F.when(F.char_length(bare) >= LEAST_CHARS, F.xxhash64(lowered))


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def repeated_lines(keyed: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(key, keeper) of keys in at least ``least_docs`` rows of ``keyed`` (doc_id, keys)."""
    each = keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).filter("key is not null")
    some = each.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("doc_id"))
    order = [F.col("key"), F.col("doc_id").desc_nulls_last()]
    ranged = some.repartitionByRange("key").sortWithinPartitions(*order)
    own = Window.partitionBy("key").orderBy(order[1])
    first = ranged.withColumn("place", F.row_number().over(own)).withColumn(
        "docs", F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return first.filter((F.col("place") == 1) & (F.col("docs") >= least_docs)).select("key", F.col("doc_id").alias("keeper"))


def drop_bitmaps(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(doc_id, tie, bits) of documents that lose lines; ``tie`` is the text's hash."""
    keyed = settle(docs.select("doc_id", F.xxhash64("text").alias("tie"), F.transform(_lines(), _key).alias("keys")).filter(
        F.exists("keys", lambda k: k.isNotNull())), "line-keys")
    lines = keyed.select("doc_id", "tie", F.posexplode("keys").alias("line", "key")).filter("key is not null")
    gone = lines.join(repeated_lines(keyed, least_docs), "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.expr("shiftleft(1L, line % 64)")
    parts = gone.groupBy("doc_id", "tie", F.floor(F.col("line") / 64).alias("at")).agg(F.bit_or(bit).alias("bits"))
    sparse = parts.groupBy("doc_id", "tie").agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("parts"))
    before = lambda i: F.when(i == 0, F.lit(-1).cast("long")).otherwise(F.get("parts", i - 1)["at"])
    dense = F.flatten(F.transform("parts", lambda p, i: F.concat(
        F.array_repeat(F.lit(0).cast("long"), (p["at"] - before(i) - 1).cast("int")), F.array(p["bits"]))))
    return sparse.select("doc_id", "tie", dense.alias("bits"))


def without_repeated_lines(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``."""
    bitmaps = drop_bitmaps(docs, least_docs).select(F.col("doc_id").alias("_id"), F.col("tie").alias("_tie"), F.col("bits").alias("_bits"))
    added = {"n_lines", "n_dropped", "kept_text"}
    names = [c for c in docs.columns if c.lower() not in added]
    docs, columns = set_aside(docs.select(*[f"`{c}`" for c in names]), "doc_id", "text")
    keyed = docs.withColumn("_own", F.xxhash64("text")).hint("merge")
    both = keyed.join(bitmaps, keyed.doc_id.eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_tie")), "left")
    gone = lambda i: F.coalesce(F.getbit(F.get("_bits", F.floor(i / 64).cast("int")), i % 64), F.lit(0).cast("byte")) == 1
    kept = F.array_join(F.filter(_lines(), lambda _, i: ~gone(i)), "\n")
    out = {
        "n_lines": F.size(_lines()).cast("long"),
        "n_dropped": F.aggregate(F.coalesce("_bits", F.array().cast("array<bigint>")), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b)),
        "kept_text": F.when(F.col("_bits").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
    }
    return both.select(*columns, *[c.alias(n) for n, c in out.items()])


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them go, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
