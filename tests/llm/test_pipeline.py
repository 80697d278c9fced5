import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as P
from starloom.llm import mixing, token_files
from starloom.llm.text import read_table


def test_each_stage_takes_effect(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in P.STAGES:
        docs = P.settle(stage(spark, docs, folder), "test-stage")
        counts.append(docs.count())
        if name != P.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 and counts[5] == counts[4]


@pytest.mark.parametrize("share", [0.91, 0.6])
def test_one_of_a_group_of_near_copies_survives(spark, share):
    # Made-up pages of one host with much in common: above 80 per cent they are copies, below it a template's pages.
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    common = "\n".join(own(1000 + k, 10) for k in range(int(100 * share)))
    rows = [(i, common + "\n" + own(i, int(1000 * (1 - share))), "en", "a", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = P.keep_one_copy(spark, P.settle(P.keep_good(spark, docs, ""), "test-good"), "").collect()
    assert [r.doc_id for r in kept] == ([0] if share > 0.8 else [])


def read_ids(spark, manifest):
    """Documents of the token files, in the order written, with their file."""
    for row in manifest.orderBy("part").collect():
        fs, path = token_files.file_system(row.path)
        with fs.open_input_stream(path) as f:
            yield from ((row.part, i, ids.tolist()) for i, ids in token_files.read_file(f))


def test_token_files_hold_the_mix_in_order(spark, tokenizer_path, tmp_path):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30 + 53 * i % 900)), "en", f"s{i % 3}", 0) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    mix = P.settle(mixing.mixed(docs, shard_slots=100, span_blocks=8), "test-mix")
    manifest = token_files.write_corpus(mix, tokenizer_path, f"file://{tmp_path}", as_stored=True)
    library, text, source = Tokenizer.from_file(tokenizer_path), {r[0]: r[1] for r in rows}, {r[0]: r[3] for r in rows}

    written, words, ends, unfinished = list(read_ids(spark, manifest)), Counter(), Counter(), {}
    for part, doc_id, ids in written:
        piece = library.decode([i for i in ids if i != token_files.END_ID])
        words[part, source[doc_id]] += len(piece.split())
        ends[doc_id] += ids.count(token_files.END_ID)
        assert token_files.END_ID not in ids[:-1]
        joined = next((before + piece for before in unfinished.get(doc_id, []) if text[doc_id].startswith(before + piece)), piece)
        assert text[doc_id].startswith(joined)  # the words of each copy, in their order
        if joined != piece:
            unfinished[doc_id].remove(joined.removesuffix(piece))
        if ids[-1] != token_files.END_ID:
            unfinished.setdefault(doc_id, []).append(joined)
    assert not any(unfinished.values()) and len(written) > sum(ends.values())  # some copies were divided, all were ended

    plan, _ = mixing.planned_mix(mixing._sized(docs), shard_slots=100, span_blocks=8)
    drawn = plan.select("source", F.explode("runs").alias("r")).select("source", "r.words", F.explode("r.slots").alias("slot"))
    want = {(r["shard"], r.source): r.n for r in drawn.groupBy("source", "slot.shard").agg(F.sum("words").alias("n")).collect()}
    shards = {s: i for i, s in enumerate(sorted({s for s, _ in want}))}
    assert words == {(shards[s], name): n for (s, name), n in want.items()} and len(shards) > 4
    copies = plan.select("doc_id", F.array_max(F.transform("runs", lambda r: F.size(r.slots))).alias("n")).collect()
    assert ends == +Counter({r.doc_id: r.n for r in copies})


def test_odd_rows_and_an_empty_table(spark, odd_rows):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    good = "\n".join(" ".join(f"line{j}word{k}" for k in range(9)) for j in range(9))
    rows = [(i, t, None, None, None, "x", 1) for i, t in [*odd_rows, (50, good), (50, good), (51, good + " end"), (None, good.upper() + " x y z " * 3)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, count string, _id int")
    for table, kept in ((docs, 1), (docs.limit(0), 0)):
        for _, stage in P.STAGES[:-1]:
            table = P.settle(stage(spark, table, folder), "test-odd")
            assert table.columns == docs.columns
        assert table.dropDuplicates(["doc_id"]).count() == kept
        assert P.write_tokens(spark, table, folder).dropDuplicates(["doc_id"]).count() == kept
