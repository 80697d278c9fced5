"""From raw documents to token files, in stages that each write their result.

    quality rules      documents that fail go, and boilerplate lines with them
    near duplicates    one document of each group of near copies stays
    decontamination    benchmark passages are cut; documents full of them go
    source mix         documents repeat or shrink until sources meet their weights
    token files        the mix becomes Huffman-coded ids, file by file and in its
                       order; one row per copy of a document, or part of one

A stage reads everything its predecessor kept.  All but the last return the
columns of ``documents`` (doc_id, text, lang, source, n_chars) and any others
that it has, whatever their names.

Near copies count as one document when lines are counted, so that the second
stage finds them and keeps one.  Null and empty texts fail the quality rules.
Rows without an id are documents, too; rows of one id and text are one.  Rows
without a source count as one source.  An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontaminate, mixing, near_duplicates, quality_rules, token_files, tokenizer
from starloom.llm.components import settle
from starloom.llm.text import read_table
from starloom.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, near_copies_once=True)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.cut_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    files = token_files.write_corpus(docs, tokenizer.default_path(), scratch_path(spark, "corpus"), as_stored=True)
    return token_files.read_corpus(files)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", cut_benchmark),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns what the token files hold."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
