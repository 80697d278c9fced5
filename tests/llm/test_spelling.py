import random
import re
from collections import Counter

from starloom.llm import spelling as S


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def brute(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(n, letters, seed):
    """Random words with many random misspellings of each other."""
    draw, words = random.Random(seed), set()
    while len(words) < n:
        word = "".join(draw.choices(letters, k=draw.choice((5, 5, 6, 7, 12))))
        for _ in range(draw.randrange(6)):
            words.add(word)
            at = draw.randrange(len(word) + 1)
            word = draw.choice((word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1:]))
    return {w: draw.choice((3, 4, 6, 8, 9, 20, 50)) for w in sorted(words) if len(w) >= 5}


def test_same_as_comparing_all_words(spark):
    for letters in ("ab", "abcdeéÿ", "abcdefghijklmnop"):
        counts = made_up_words(700, letters, len(letters))
        got = S.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
        assert set(map(tuple, got)) == brute(counts) and len(got) == len(counts)


def test_no_pair_is_lost_whatever_is_frequent(spark):
    counts = made_up_words(400, "abcé", 5)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {(a, b, counts[b]) for a in counts for b in counts if one_edit(a, b)}
    for entries in (1, 50, 10**9):
        assert set(map(tuple, S.near_words(words, entries=entries).collect())) == expected


def test_counts_words_of_whole_texts(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(S, "PIECE", 100)
    rows = odd_rows + [(50, "Colour COLOUR colour's École-école École"), (51, "x" * 300 + " " + "colour " * 99)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, word int")
    expected = Counter(w for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = S.word_counts(docs, 4, 2).collect()
    assert {(r.word, r.n) for r in got} == {(w, n) for w, n in expected.items() if len(w) >= 4 and n >= 2}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert S.spelling_groups(S.word_counts(docs)).count() == 0
