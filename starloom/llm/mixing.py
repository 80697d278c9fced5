"""Mix the documents of many sources to target weights, in DataFrame operations alone.

1. Every source's words form one stream, cut into blocks of fixed length.
2. A source's target is its weight's share of all words, at most three times
   what it has; what is cut off goes to the others by weight.  Its number of
   output slots follows from the target.
3. Slots come in spans of neighbours.  Each span draws its output shard, so a
   shard's source counts are a multinomial draw given the totals.
4. A source's spans run through pseudorandom permutations of its spans of
   blocks, one after the other: no block is taken twice before all were taken
   once, and neighbouring blocks stay together.
5. Slots and documents meet by block index.

A document is copied once for each time its blocks are taken.  Most copies go
to one shard as they are; one on the edge of a span may be divided among
shards.  Each then gets as many of its words as were drawn for it, in the order
of shards, so that the parts in the order of the files are the text.

Draws are hashes of a seed, so reruns agree.  Null texts have no words and are
never taken; null sources are one source, the last.  Repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import settle
from starloom.llm.text import read_table, set_aside

BLOCK_WORDS = 128
MOST_REPEATS = 3
SHARD_SLOTS = 8192
#: Neighbouring blocks that go to one shard.
SPAN_BLOCKS = 64
#: Words of a source whose order one task settles.
PART_WORDS = 1_000_000
#: A prime above any number of blocks, so its powers permute them.
PRIME = (1 << 40) + 15

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size: one row each) with ``weight`` and ``target``.

    Sources by code point, nulls last, weigh 1, 2, 3 and again.  Targets rise
    with the weights to one common level, except where a source's limit is
    lower; the level is the highest that the limits below it leave for the rest.
    """
    ordered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ordered = ordered.withColumn("weight", (F.col("source_no") - 1) % 3 + 1).withColumn("most", most_repeats * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    ordered = ordered.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    return ordered.withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))).drop("most", "level")


def times_mod(a: Column, b: Column, n: Column) -> Column:
    """a * b mod n without overflow, for values up to 2^40."""
    high, low = F.shiftright(b, 20), b.bitwiseAND(F.lit((1 << 20) - 1))
    return ((a * high % n) * F.lit(1 << 20) % n + a * low) % n


def shard_count(targets: DataFrame, shard_slots: int = SHARD_SLOTS) -> int:
    """Number of output shards for all slots of ``targets``."""
    return max(1, -(-(targets.agg(F.sum("n_slots")).first()[0] or 0) // shard_slots))


def drawn_slots(targets: DataFrame, seed: int = 0, shard_slots: int = SHARD_SLOTS, span_blocks: int = SPAN_BLOCKS) -> DataFrame:
    """One row per output slot: (source_no, block, slot, shard).

    ``targets`` has source_no, n_blocks and n_slots.  Blocks behind a source's
    last whole span keep their place at its end.
    """
    shards = F.lit(shard_count(targets, shard_slots))
    runs = targets.filter("n_slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / shard_slots))))
    slots = runs.repartition("source_no", "run").withColumn(
        "slot", F.explode(F.sequence(F.col("run") * shard_slots, F.least(F.col("n_slots"), (F.col("run") + 1) * shard_slots) - 1)))
    turn, at = F.floor(F.col("slot") / F.col("n_blocks")), F.col("slot") % F.col("n_blocks")
    span, n = F.floor(at / span_blocks), F.floor(F.col("n_blocks") / span_blocks)
    whole = F.greatest(n, F.lit(1).cast("long"))
    factor = F.lit(PRIME) % whole
    for later in range(1, MOST_REPEATS):
        factor = F.when(turn >= later, times_mod(factor, F.lit(PRIME) % whole, whole)).otherwise(factor)
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no", turn), whole)
    block = F.when(span < n, (times_mod(factor, span, whole) + shift) % whole * span_blocks + at % span_blocks).otherwise(at)
    return slots.select("source_no", block.alias("block"), "slot", F.pmod(F.xxhash64("source_no", turn, span, F.lit(seed)), shards).alias("shard"))


def _placed(rows: DataFrame, block_words: int, part_words: int) -> tuple[DataFrame, DataFrame]:
    """Rows (source, size, doc_id, tie) with their place in their source's stream, and the targets."""
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    targets = targets.withColumn("n_blocks", blocks).withColumn(
        "n_slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("n_blocks") / F.col("source_size"))).otherwise(0).cast("long"))
    targets = settle(targets, "source-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    own = targets.withColumnRenamed("source", "_source")
    placed = rows.join(own, rows.source.eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(total // part_words + 1)))
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "part").orderBy("doc_id", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("begin", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(parts, ["source_no", "part"]).withColumn("begin", F.col("begin") + F.col("offset")).drop("offset", "part"), targets


def planned_mix(rows: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, part_words: int = PART_WORDS,
                shard_slots: int = SHARD_SLOTS, span_blocks: int = SPAN_BLOCKS) -> tuple[DataFrame, int]:
    """Rows (doc_id, source, size, tie) with source_size, target and ``runs``, and the number of shards.

    A run is what a row has of one block: the word it starts ``at``, its number
    of ``words``, and the ``slots`` (slot, shard) that take the block.
    """
    placed, targets = _placed(rows, block_words, part_words)
    placed = settle(placed, "placed")  # rows of one place in a source are told apart by it below
    slots = drawn_slots(targets, seed, shard_slots, span_blocks).groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("slot", "shard"))).alias("slots"))
    first = F.floor(F.col("begin") / block_words)
    last = F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    pieces = placed.filter("size > 0").select("source_no", "begin", "size", F.explode(F.sequence(first, last)).alias("block"))
    start = F.greatest("begin", F.col("block") * block_words)
    pieces = pieces.withColumn("at", start - F.col("begin")).withColumn("words", F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words) - start)
    # Slots come from a tiny table, so their size is easily taken for tiny too; they must not be broadcast.
    met = pieces.hint("merge").join(slots, ["source_no", "block"], "left")
    taken = F.coalesce("slots", F.array().cast(slots.schema["slots"].dataType)).alias("slots")
    runs = met.groupBy("source_no", "begin").agg(F.sort_array(F.collect_list(F.struct("at", "words", taken))).alias("runs"))
    full = placed.filter("size > 0").join(runs, ["source_no", "begin"])
    columns = ["doc_id", "source", "size", "tie", "source_size", "target"]
    none = placed.filter("size = 0").select(*columns, F.array().cast(runs.schema["runs"].dataType).alias("runs"))
    return full.select(*columns, "runs").union(none), shard_count(targets, shard_slots)


def _parts() -> Column:
    """What the shards get of each copy of a row's words: (shard, slot, begin, end, n) of n words taken."""

    def of_copy(copy: Column) -> Column:
        taken = F.transform("runs", lambda r: F.struct(
            F.get(r.slots, copy).shard.alias("shard"), F.get(r.slots, copy).slot.alias("slot"), r.words.alias("words")))

        def parts(t: Column) -> Column:
            words = lambda chosen: F.aggregate(F.filter(t, chosen), F.lit(0).cast("long"), lambda n, x: n + x.words)
            return F.transform(F.array_sort(F.array_distinct(F.transform(t, lambda x: x.shard))), lambda shard: F.struct(
                shard.alias("shard"), F.array_min(F.transform(F.filter(t, lambda x: x.shard == shard), lambda x: x.slot)).alias("slot"),
                words(lambda x: x.shard < shard).alias("begin"), words(lambda x: x.shard <= shard).alias("end"),
                words(lambda x: x.shard.isNotNull()).alias("n")))

        # An array of one, so that the blocks taken are found once and not for each shard.
        return F.flatten(F.transform(F.array(F.filter(taken, lambda x: x.shard.isNotNull())), parts))

    most = F.array_max(F.transform("runs", lambda r: F.size(r.slots)))
    copies = F.when(most > 0, F.sequence(F.lit(0), most - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(copies, of_copy))


def _sized(docs: DataFrame) -> DataFrame:
    return settle(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
                              F.xxhash64("text").alias("tie")), "sizes")


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    taken = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.words * F.size(r.slots))
    return planned_mix(_sized(docs), **options)[0].select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, in the columns of ``docs``: each partition is one output
    shard, so a write gives each shard a file of its own.

    A row is one copy of a document, or what a shard has of one; the next part
    is in a later file.  ``n_chars``, if there, counts the characters from the
    row's first to the last of its copy, so parts that go on elsewhere have a
    shorter text.  Rows of one doc_id and text are one document.
    """
    plan, shards = planned_mix(_sized(docs).dropDuplicates(["doc_id", "tie"]), **options)
    plan = plan.select(F.col("doc_id").alias("_id"), F.col("tie").alias("_tie"), F.col("size").alias("_size"), _parts().alias("_parts"))
    docs, columns = set_aside(docs, "doc_id", "text", "source", "n_chars")
    texts = docs.withColumn("_own", F.xxhash64("text")).hint("merge")
    both = texts.join(plan.filter(F.size("_parts") > 0), texts.doc_id.eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_tie")))
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").limit(1).count():
        both = both.dropDuplicates(["doc_id", "_own"])
    whole = lambda p: p.end - p.begin == F.col("_size")
    # Words with the white space around them, found once for all parts of a text.
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+$)?)"), F.lit(1))
    words = F.when(~F.forall("_parts", whole), words)
    between = lambda w, a, b: F.array_join(F.slice(w, (a + 1).cast("int"), (b - a).cast("int")), "")
    parts = F.flatten(F.transform(F.array(words), lambda w: F.transform("_parts", lambda p: F.struct(
        p.shard.cast("int").alias("shard"), p.slot.alias("slot"),
        F.when(whole(p), F.col("text")).otherwise(between(w, p.begin, p.end)).alias("text"),
        F.when(~whole(p) & (p.end < p.n), F.char_length(between(w, p.end, p.n))).otherwise(0).alias("more")))))
    both = both.select(*[c for c in docs.columns if c.lower() != "text"], F.explode(parts).alias("_part")).withColumn("text", F.col("_part.text"))
    if "n_chars" in docs.columns:
        both = both.withColumn("n_chars", (F.char_length("text") + F.col("_part.more")).cast(docs.schema["n_chars"].dataType))
    dealt = both.withColumns({"_shard": F.col("_part.shard"), "_order": F.xxhash64("source", "_part.slot")})
    return dealt.repartitionById(shards, "_shard").sortWithinPartitions("_order", "doc_id").select(*columns)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document's words."""
    return words_taken(read_table(spark, folder, "documents"))
