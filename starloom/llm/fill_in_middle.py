"""Rearrange texts for fill-in-the-middle training, by one regular expression per row.

``regexp_count`` gives a text's number of units (characters, unless another
pattern is given).  Two hashes of the document's id choose the cuts a <= b, and
a pattern made for the row, ``(unit{a}+)(unit{b-a}+)(rest)``, captures prefix,
middle and suffix in one match; its replacement writes them in their new order:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text as it is

Possessive groups never step back, so a match takes one pass and no stack.

Null texts are empty, and empty texts stay plain, as do those that contain a
marker, which could not be told from ours.  Rows with equal ids are cut at the
same shares; null ids count as an empty id.  Columns of the input stay, unless
they are named like an added one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import read_table

#: Any one character, line breaks included.
CHARACTER = "(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, how many are rearranged, and of a hundred of those, how many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

ADDED = ("n", "form", "prefix_units", "middle_units", "output")


def unit_count(text: Column, unit: str = CHARACTER) -> Column:
    """How many units follow each other in ``text``.

    Counted by the 256 first, so that matches in memory stay few.
    """
    many = f"(?:{unit}){{256}}+"
    return F.regexp_count(text, F.lit(f"{many}|{unit}")) + 255 * F.regexp_count(text, F.lit(many))


def _draw(doc_id: Column, seed: int, which: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * which + 1, 8), 16, 10).cast("long")


def rearranged(docs: DataFrame, seed: int = 1, unit: str = CHARACTER, rearranged_percent: int = REARRANGED,
               suffix_first_percent: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` (doc_id, text) with the number of units ``n``, the ``form``, the
    units of prefix and middle (null if plain), and the ``output``.

    ``unit`` is a pattern that matches units one after the other without gaps.
    What follows the last of them belongs to the suffix.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED])
    text = F.coalesce("text", F.lit(""))
    draws = F.array(*[_draw(F.col("doc_id"), seed, i) for i in range(4)])
    rows = docs.select(kept.alias("row"), text.alias("text"), draws.alias("h"), unit_count(text, unit).cast("long").alias("n"))
    one, other = (F.col("h")[i] % (F.col("n") + 1) for i in (0, 1))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h")[2] % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(F.col("h")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("row", "text", "n", form.alias("form"), F.least(one, other).alias("a"), F.abs(one - other).alias("between"))
    pattern = F.concat(F.lit(rf"\A((?:{unit}){{"), "a", F.lit(rf"}}+)((?:{unit}){{"), "between", F.lit(r"}+)((?s:.*+))\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    cut = F.col("form") != "plain"
    return rows.select("row.*", "n", "form", F.when(cut, F.col("a")).alias("prefix_units"), F.when(cut, F.col("between")).alias("middle_units"),
                       output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    first, second, third = (re.escape(m) for m in (PREFIX, SUFFIX, MIDDLE))
    back = lambda a, b, order: F.regexp_replace(output, F.lit(rf"\A{a}((?s:.*?)){b}((?s:.*?)){third}((?s:.*+))\z"), F.lit(order))
    return F.when(form == "psm", back(first, second, "$1$3$2")).when(form == "spm", back(second, first, "$2$3$1")).otherwise(output)


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the result and of the text rebuilt from it."""
    done = rearranged(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                       digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
