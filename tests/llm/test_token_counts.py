from tokenizers import Tokenizer

from starloom.llm import token_counts as C

#: Made-up texts around the tokenizer's rules.
TEXTS = ["I'll  be\n\n there<|endoftext|>now<|endoftext|>", "''s 12ab  \t x", "Ünïcödé 漢字かな 😀😀", "a  <|endoftext", "word " * 300_000]


def test_counts_match_the_tokenizer_library(spark, odd_rows, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, N_Tokens string")
    want = sorted(((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows), key=repr)
    for table in (C.TABLE, 3):
        got = C.with_token_counts(docs, tokenizer_path, table).select("doc_id", "n_bytes", "n_tokens").collect()
        assert sorted(map(tuple, got), key=repr) == want
    assert C.with_token_counts(docs.limit(0), tokenizer_path).count() == 0


def test_full_cache_starts_again(tokenizer_path):
    lengths = C.Lengths(tokenizer_path, [("a", 1)])
    lengths.most = 3
    text = "a bb cc dd ee a"
    assert lengths.count(text) == len(lengths.bpe.encode(text)) and len(lengths) <= 3
