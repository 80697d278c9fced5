import io
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import token_files as F
from starloom.llm.huffman import Code, code_lengths
from starloom.llm.tokenizer import load


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=900), st.integers(6, 18))
def test_huffman_round_trip(ids, longest):
    ids = np.array(ids, np.uint32)
    lengths = code_lengths(np.bincount(ids, minlength=41), longest)
    assert lengths.max() <= longest
    code = Code(lengths)
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_code_lengths_are_best():
    lengths = code_lengths(np.array([1, 1, 2, 4, 8, 0]), 18)
    assert lengths.tolist() == [4, 4, 3, 2, 1, 0]
    limited = code_lengths(np.array([1, 1, 2, 4, 8, 0]), 3)
    assert limited.max() == 3 and sum(2.0 ** -x for x in limited.tolist() if x) == 1


def test_ids_match_the_tokenizer_library(odd_rows, tokenizer_path):
    library, own = Tokenizer.from_file(tokenizer_path), load(tokenizer_path)
    texts = [t or "" for _, t in odd_rows] + ["a<|endoftext|> b", "I'll 've 'S we're 12ab34", "\n" * 3_000_000, "word, " * 400_000]
    for t in texts:
        assert own.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids


def test_damage_is_found():
    out = io.BytesIO()
    F.write_file(out, Code(code_lengths(np.array([1, 2, 3]))), iter([(1, np.array([0, 1, 2], np.uint32))]))
    data = bytearray(out.getvalue())
    data[-1] ^= 255
    with pytest.raises(ValueError):
        list(F.read_file(io.BytesIO(bytes(data))))


def test_round_trip_of_a_corpus(spark, odd_rows, tokenizer_path, tmp_path):
    library = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame([(i, t, 1) for i, t in odd_rows[::-1]], "doc_id long, text string, ids int")
    got = F.read_corpus(F.write_corpus(docs.repartition(5), tokenizer_path, f"file://{tmp_path}")).orderBy("start").collect()
    want = {}
    for i, t in odd_rows:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.setdefault(i, []).append((len(ids), zlib.crc32(ids.tobytes())))
    assert [r.doc_id for r in got] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    for i, rows in want.items():
        assert sorted(rows) == sorted((r.n_tokens, r.ids_crc32) for r in got if r.doc_id == i)
    empty = F.write_corpus(docs.limit(0), tokenizer_path, f"file://{tmp_path}/none")
    assert F.read_corpus(empty).count() == 0
