import hashlib
import re

from starloom.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, body in items:
            b = words(body)
            n = min(10, len(b))
            for j in range(len(b) - n + 1 if n else 0):
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == b[j:j + n]:
                        hit |= set(range(i, i + n))
                        ids.add(item)
        ids = sorted(str(i) for i in ids if i is not None)
        out.append((doc, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


ITEMS = [(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"), (2, "Short item, here"), (10, "short ITEM here"),
         (3, None), (4, ""), (None, "nameless words only"), (5, "alpha beta gamma delta epsilon zeta eta theta iota kappa")]
DOCS = [(100, "So ALPHA-beta gamma delta epsilon zeta eta; theta iota kappa lambda mu. End short item! here"),
        (101, "alpha beta gamma delta epsilon zeta eta theta iota"), (102, "these are nameless words only"), (102, "clean text")]


def test_matches_brute_force_in_one_block_and_in_many(spark, odd_rows):
    rows = DOCS + odd_rows
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(map(tuple, D.contamination(docs, items).collect()), key=repr) == brute(rows, ITEMS)
    many = D.find_passages(docs, items, block_bytes=40).select("doc_id", "n_words", "hit_items").collect()
    one = D.find_passages(docs, items).select("doc_id", "n_words", "hit_items").collect()
    assert sorted(many, key=repr) == sorted(one, key=repr)


def test_cuts_passages_and_drops_covered_documents(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in DOCS], "doc_id long, text string, N_WORDS string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r.doc_id: r.text for r in D.cut_passages(docs.filter("doc_id != 100"), items).collect()}
    assert got == {101: DOCS[1][1], 102: "clean text"}
    long = spark.createDataFrame([(1, "é " * 20 + "short item here" + " ü" * 20, 3)], "doc_id long, text string, n_chars int")
    row = D.cut_passages(long, items).first()
    assert row.text == "é " * 20 + " ü" * 20 and row.n_chars == 80


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert D.contamination(docs, items).count() == 0
    some = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert not any(r.contaminated for r in D.contamination(some, items).collect())
