import datetime as dt
import os
import tempfile

import pytest

from starloom.sources import compaction as C
from starloom.sources.compaction_sql import COMPACT_RAW_LAYER_SQL
from starloom.sources.layers import newest, write_together
from starloom.sources.raw import RAW_KEYS, RawLayer
from tests.conftest import compare_with_sql, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    compare_with_sql(C.run_compact_raw_layer(spark, path), duck_for(path), COMPACT_RAW_LAYER_SQL)


def test_only_real_changes_stay(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, "a", ["x"], at(1)), (1, "a", ["x"], at(1)), (1, "a", ["x"], at(2)), (1, "A", ["x"], at(3)), (1, "a", ["x"], at(4)),
            (1, None, ["x"], at(5)), (1, "", ["x"], at(6)), (1, "", None, at(7)), (1, "", [], at(8)), (1, "", ["x", None], at(9)),
            (1, "", ["x", None], at(10)), (2, None, None, at(1)), (2, None, None, at(2))]
    images = spark.createDataFrame(rows, "id long, name string, tags array<string>, extracted_at timestamp_ntz")
    got = sorted((r.id, r.extracted_at.day, r._fate) for r in C.with_fate(images, ["id"]).collect())
    copy, same, kept = "copy", "unchanged", "kept"
    assert got == [(1, 1, copy), (1, 1, kept), (1, 2, same), (1, 3, kept), (1, 4, kept), (1, 5, kept), (1, 6, kept), (1, 7, kept),
                   (1, 8, kept), (1, 9, kept), (1, 10, same), (2, 1, kept), (2, 2, same)]


def test_compacting_twice_drops_nothing_and_states_stay(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="starloom-compact-")
    raw = RawLayer(spark, odd_dir)
    folder, _ = C.compact(raw, root)
    again, counts = C.compact(RawLayer(spark, folder), f"{root}/again")
    assert all(r.copies == r.unchanged == 0 and r.images == r.kept > 0 for r in counts.collect())
    for name in RAW_KEYS:
        before, after = (x.current(name).drop("extracted_at") for x in (raw, RawLayer(spark, folder)))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_a_stopped_run_shows_nothing(spark):
    root = tempfile.mkdtemp(prefix="starloom-layers-")
    first = write_together(spark, root, {"a": spark.range(3), "b": spark.range(2)})

    def stop(path):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        write_together(spark, root, {"a": spark.range(9), "b": stop})
    assert newest(spark, root) in (first, f"file:{first}") and spark.read.parquet(f"{newest(spark, root)}/a.parquet").count() == 3
    assert newest(spark, f"{root}/none") is None
