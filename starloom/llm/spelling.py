"""Group spelling variants: words one edit apart, found through grams of variable length.

1. Grams of two characters are extended, up to ``LONGEST`` characters, as long
   as they are frequent in the vocabulary.  The dictionary of frequent grams is
   all that is broadcast.  At most ``ENTRIES`` grams of each length are in it,
   for it holds those in more than one of ``ENTRIES`` places.
2. A word is cut into the grams that start at each of its characters.
3. One edit can only change the grams that reach over its place.  The most that
   lie over one place bound the grams that a near word may lack, so near words
   share one of the rarest grams, one more than that bound.  Only the lists of
   these grams are merged, for words of equal or neighbouring lengths.
4. Each pair met there is verified by its edit distance.

No pair is lost: a word of n characters has n + 1 grams and an edit changes at
most ``LONGEST`` of them, so the shortest word must be as long as that.

A word's form is its near word of largest count, if that is at least twice as
frequent; following forms leads to the root of its group.  Null texts have no
words; repeated rows count each; other columns are not looked at.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import settle

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, LEAST_COUNT = 5, 3
LONGEST, ENTRIES = 5, 50_000
TIMES_RARER = 2
#: Characters of text worked on at once, and words counted before a task hands them on.
PIECE, HELD_WORDS = 1 << 20, 200_000
_FIRST, _LAST = "\x02", "\x03"


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def runs_of(text: str, letters: str = LETTERS) -> Iterator[list[str]]:
    """Longest runs of letters, in lists for about ``PIECE`` characters each."""
    run, gap, at = re.compile(f"[{letters}]+"), re.compile(f"[^{letters}]"), 0
    while at < len(text):
        stop = gap.search(text, at + PIECE)
        end = stop.start() if stop else len(text)
        yield run.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n): lower-cased runs of letters of all texts, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                for words in runs_of(lowered(text.as_py() or "")):
                    held.update(words)
                    if len(held) >= HELD_WORDS:
                        yield rows()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long").filter(F.char_length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def frequent_grams(words: DataFrame, longest: int = LONGEST, entries: int = ENTRIES) -> dict[str, int]:
    """Grams found in more than one of ``entries`` places of the vocabulary, with their counts.

    A gram is at least as frequent as any that it begins, so the dictionary
    holds the beginnings of all its entries.
    """
    marked, at = F.concat(F.lit(_FIRST), "word", F.lit(_LAST)), F.col("at")
    places = words.select(marked.alias("w"), F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("at"))
    limit = (words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0) // entries
    length = F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.char_length("w") - at + 1))).alias("q")
    grams = places.select("w", "at", length).groupBy(F.col("w").substr(at, F.col("q")).alias("gram")).count()
    return {r.gram: r["count"] for r in grams.filter(F.col("count") > limit).collect()}


def grams_of(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram that starts at each place of the marked word."""
    marked, grams = f"{_FIRST}{word}{_LAST}", []
    for at in range(len(marked) - 1):
        end = at + 2
        while end < len(marked) and end - at < longest and marked[at:end] in frequent:
            end += 1
        grams.append(marked[at:end])
    return grams


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The grams of which every word one edit away has at least one among its own.

    A gram's second occurrence in a word is told apart from its first.
    """
    grams = grams_of(word, frequent, longest)
    over = [sum(at + len(grams[at]) > place for at in range(max(0, place - longest + 1), place + 1)) for place in range(1, len(word) + 1)]
    seen: Counter[str] = Counter()
    numbered = []
    for gram in grams:
        numbered.append((frequent.get(gram, 0), gram, seen[gram]))
        seen[gram] += 1
    return [f"{gram}{number}" for _, gram, number in sorted(numbered)[: max(over) + 1]]


def near_words(words: DataFrame, longest: int = LONGEST, entries: int = ENTRIES) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) one edit apart, in both directions.

    Words must be different and at least ``longest`` characters long.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest, entries))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [rarest_grams(w, shared.value, longest) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(grams, pa.list_(pa.string()))], names=["word", "n", "grams"])

    size = F.char_length("word")
    lists = settle(words.select("word", "n").mapInArrow(cut, "word string, n long, grams array<string>").select(
        "word", "n", size.alias("size"), F.explode("grams").alias("gram")), "gram-lists")
    one = lists.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("size"), "gram")
    other = lists.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "size", "gram")
    met = one.join(other, ["size", "gram"]).filter(((F.char_length("a") < F.col("size")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = settle(met.select("a", "a_n", "b", "b_n").distinct(), "near-words")
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(pairs.select("b", "a", "a_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form), which must not lead in circles.

    Each turn doubles the steps taken.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")), "roots")
    for turn in itertools.count():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = settle(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")


def spelling_groups(words: DataFrame, times_rarer: int = TIMES_RARER) -> DataFrame:
    """Per row of ``words`` (word, n): its number of near words, its form with that one's count, and its root."""
    words = settle(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form = F.when(-F.col("best.col1") >= times_rarer * F.col("n"), F.col("best.near"))
    joined = words.join(near, "word", "left").withColumn("form", form)
    joined = settle(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form",
                                  F.when(form.isNotNull(), -F.col("best.col1")).alias("form_n")), "forms")
    found = joined.join(roots(joined.filter("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
