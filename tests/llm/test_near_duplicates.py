import random
import re

from starloom.llm import near_duplicates as N
from starloom.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(rows, similarity, size):
    sets = [shingles(t, size) for _, t in rows]
    own = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and own[i] != own[j] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                own = [own[j] if x == own[i] else x for x in own]
    out = []
    for i, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if own[j] == own[i] and rows[j][0] is not None]
        name = doc if not sets[i] else min(ids, default=None)
        out.append((doc, len(sets[i]), name, name == doc))
    return sorted(out, key=repr)


def made_up(seed=3):
    """Originals of random words, and copies with some words replaced."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    rows = []
    for n in (4, 30, 120, 300):
        for _ in range(4):
            base = [word() for _ in range(n)]
            for share in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1):
                rows.append(" ".join(word() if r.random() < share else w for w in base))
    r.shuffle(rows)
    return [(1000 - i, t) for i, t in enumerate(rows)]


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, N.near_duplicates(docs, **options).collect()), key=repr)


def test_matches_brute_force(spark, odd_rows):
    rows = made_up() + odd_rows
    assert found(spark, rows) == brute(rows, 80, 5)
    want, options = brute(rows, 85, 3), {"similarity": 85, "shingle": 3}
    assert found(spark, rows, **options) == want
    assert found(spark, rows, bucket_rows=2, cluster_bytes=2000, **options) == want  # everything cut into blocks


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (7, "A b c d e f", "y"), (8, "", "z"), (9, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key string")
    assert sorted(r.doc_id for r in N.keep_one_of_each(docs).collect()) == [5, 8, 9]
    assert N.keep_one_of_each(docs).columns == docs.columns


def test_empty_table(spark):
    assert found(spark, []) == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
