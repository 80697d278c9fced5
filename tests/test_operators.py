"""Generic operators on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starloom.operators.merge import full_refresh, insert_missing, upsert_by_key
from starloom.operators.positions import assign_surrogate_keys, ntile_of, with_positions
from starloom.operators.ranking import rank_desc
from starloom.operators.scd import scd1_update, scd2_merge

D = dt.date


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    rows = with_positions(df, [F.col("v").asc()], "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1000))
    assert all(r.pos == r.v for r in rows)


def test_positions_store_only_the_columns_to_keep(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "name string, v int")
    out = with_positions(df, [F.col("v").asc()], "pos", columns=["name"])
    assert out.columns == ["name", "pos"]
    assert sorted(map(tuple, out.collect())) == [("a", 2), ("b", 0), ("c", 1)]


def test_ntile_matches_sql_sizes(spark):
    for n in (1, 7, 10, 23):
        df = spark.range(n).withColumn("t", ntile_of(F.col("id"), F.lit(n), 10))
        sizes = [r["count"] for r in df.groupBy("t").count().orderBy("t").collect()]
        q, r = divmod(n, 10)
        assert sizes == [q + 1] * r + [q] * (min(10, n) - r)


def test_rank_desc_gaps_after_ties(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("b", 1), ("a", None)], "g string, v int")
    got = sorted((r.g, r.v, r.rank) for r in rank_desc(df, ["g"], "v").collect() if r.v is not None)
    assert got == [("a", 3, 3), ("a", 5, 1), ("a", 5, 1), ("b", 1, 1)]


def test_scd2_then_scd1(spark):
    dim = None
    staged = spark.createDataFrame([(1, D(2024, 1, 1), "Hanoi", "a@x"), (1, D(2024, 2, 1), "Hue", "a@x"),
                                    (2, D(2024, 1, 1), "Vinh", "b@x")],
                                   "id long, load_date date, city string, email string")
    out = scd2_merge(dim, staged, "id", "sk", ["city"], ["email"])
    rows = sorted((r.id, r.city, r.effective_date, r.expiry_date, r.is_current) for r in out.collect())
    assert rows == [(1, "Hanoi", D(2024, 1, 1), D(2024, 2, 1), False), (1, "Hue", D(2024, 2, 1), None, True),
                    (2, "Vinh", D(2024, 1, 1), None, True)]
    upd = scd1_update(out, spark.createDataFrame([(1, "new@x")], "id long, email string"), "id", ["email"])
    got = {(r.id, r.is_current): r.email for r in upd.collect()}
    assert got[(1, True)] == "new@x" and got[(1, False)] == "a@x" and got[(2, True)] == "b@x"


def test_surrogate_keys_continue_after_existing(spark):
    existing = spark.createDataFrame([(1001,), (1005,)], "k long")
    new = spark.createDataFrame([(3,), (1,)], "id long")
    got = sorted((r.id, r.k) for r in assign_surrogate_keys(new, existing, "k", ["id"]).collect())
    assert got == [(1, 1006), (3, 1007)]


def test_insert_upsert_and_refresh(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    incoming = spark.createDataFrame([(2, "B"), (3, "C")], "id long, v string")
    assert sorted(tuple(r) for r in insert_missing(target, incoming, ["id"]).collect()) == [(1, "a"), (2, "b"),
                                                                                            (3, "C")]
    assert sorted(tuple(r) for r in upsert_by_key(target, incoming, ["id"]).collect()) == [(1, "a"), (2, "B"),
                                                                                           (3, "C")]
    path = tempfile.mkdtemp(prefix="starloom-refresh-") + "/t"
    full_refresh(target, path)
    full_refresh(incoming, path, keep=spark.createDataFrame([(-1, "unknown")], "id long, v string"))
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [-1, 2, 3]
