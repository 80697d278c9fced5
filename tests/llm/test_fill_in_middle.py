import hashlib
import os
import re

from starloom.llm import fill_in_middle as M


def expected(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_form_and_the_way_back(spark, odd_rows):
    texts = [t for _, t in odd_rows] + ["$1 \\2 <P <S", "has <M> in it", "😀é\r\n\x00 x" * 90, "a" * 256, "b" * 511, "lang " * 60_000]
    rows = [(i, t) for i, t in enumerate(texts * 6)] + [(None, "no id"), (7, "same id"), (7, "same id")]
    docs = spark.createDataFrame([(*r, "kept", "replaced") for r in rows], "doc_id long, text string, a string, N string")
    got = M.rearranged(docs)
    assert got.columns == ["doc_id", "text", "a", "n", "form", "prefix_units", "middle_units", "output"]
    got = got.withColumn("back", M.restored(got.output, got.form)).collect()
    key = lambda r: (repr(r[0]), r[-1])
    assert sorted([(r.doc_id, *r[3:8]) for r in got], key=key) == sorted([expected(*r) for r in rows], key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"} and all(r.a == "kept" and r.back == (r.text or "") for r in got)


def test_words_as_units(spark):
    rows = [(i, "one two  three\nfour ") for i in range(40)]
    got = M.rearranged(spark.createDataFrame(rows, "doc_id long, text string"), unit=r"\S+\s*")
    got = got.withColumn("back", M.restored(got.output, got.form)).collect()
    assert all(r.n == 4 and r.back == r.text for r in got)
    assert all(re.search(r"<M>(\S+\s+)*$", r.output) for r in got if r.form != "plain")


def test_all_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = {r.doc_id: r.text for r in M.read_table(spark, folder, "documents").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = M.run_fill_in_middle(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        *head, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (*head, digest(output), digest(texts[r.doc_id] or ""))


def test_no_documents(spark):
    assert M.rearranged(spark.createDataFrame([], "doc_id long, text string")).count() == 0
