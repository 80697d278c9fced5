import datetime as dt
import tempfile
from decimal import Decimal

from starloom.sources.flatfile import export_flat_file, import_flat_file, stage_flat_file
from starloom.sources.raw import RawLayer

SCHEMA = """id long, text string, tags array<string>, price decimal(18,2), at timestamp_ntz, ok boolean, day date, pair struct<a: int, b: string>"""
#: Made-up texts with everything that flat files tend to lose.
TEXTS = [None, "", " ", "  outer  ", "a,b", '"', '""', 'say "hi", ok', "\\", "\\N", "\\n", "\\\\n", "\\e", "\\b", "line\nbreak\r\nand\rmore\n", "tab\t", "#", "é 😀   \u0085",
         "null", "NULL", "NaN", "\0", "x" * 50_000, "\\\n", "﻿bom", "'"]


def test_odd_values_come_back(spark):
    rows = [(i, t, None if i % 4 == 0 else [] if i % 4 == 1 else [t, None, "", "x"], None if i % 3 else Decimal("-12.30"),
             None if i % 5 else dt.datetime(2024, 1, 2, 3, 4, 5, 678901), None if i % 2 else True, None if i % 3 else dt.date(1, 1, 1),
             None if i % 3 else (None, t)) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp(prefix="starloom-flat-")
    export_flat_file(df, f"{path}/file")
    got = import_flat_file(spark, f"{path}/file", df.schema)
    assert got.schema == df.schema and sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))
    export_flat_file(df.limit(0), f"{path}/none")
    assert import_flat_file(spark, f"{path}/none", df.schema).count() == 0


def test_staging_twice_gives_the_same_table(spark, odd_dir):
    films = RawLayer(spark, odd_dir).current("inv_film").drop("extracted_at")
    root = tempfile.mkdtemp(prefix="starloom-flat-")
    export_flat_file(films, f"{root}/films")
    for _ in range(2):
        staged = stage_flat_file(spark, f"{root}/films", films.schema, f"{root}/staging", "inv_film")
        assert staged.exceptAll(films).isEmpty() and films.exceptAll(staged).isEmpty()
