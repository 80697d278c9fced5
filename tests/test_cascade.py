import pytest
from pyspark.sql import functions as F

from starloom.operators import cascade as C
from starloom.sources.raw import RAW_KEYS, RawLayer


def brute(tables, refers, requests):
    """Follow every reference, row by row, until nothing more goes."""
    gone = {(t, r[RAW_KEYS[t][0]], r.get("category_id") if t == "inv_film_category" else None) for t, i in requests for r in tables[t] if r[RAW_KEYS[t][0]] == i}
    while True:
        ids = {(t, i) for t, i, _ in gone}
        more = {(t, r[RAW_KEYS[t][0]], r["category_id"] if t == "inv_film_category" else None)
                for t, rows in tables.items() for r in rows for c, p in refers[t].items() if (t, c) not in C.OPTIONAL and (p, r[c]) in ids}
        if more <= gone:
            break
        gone |= more
    cleared = {("sales_payment", r["payment_id"], None) for r in tables["sales_payment"] if ("sales_rental", r["rental_id"]) in ids}
    return {(*x, "removed") for x in gone} | {(*x, "cleared") for x in cleared - gone}


@pytest.mark.parametrize("requests", [[("hrm_store", 10)], [("geo_country", 5), ("inv_film", 3), ("sales_rental", 7)], [("hrm_staff", 10**9)]])
def test_same_as_following_every_row(spark, odd_dir, requests):
    raw = RawLayer(spark, odd_dir)
    rows = {t: [r.asDict() for r in raw.current(t).collect()] for t in RAW_KEYS}
    requests = [(t, i if i > 10**8 else sorted(r[RAW_KEYS[t][0]] for r in rows[t])[i]) for t, i in requests]
    got = C.run_cascade_delete(spark, odd_dir, requests).collect()
    assert len(set(got)) == len(got) and set(map(tuple, got)) == brute(rows, C.references({t: raw.images(t) for t in RAW_KEYS}, RAW_KEYS), requests)
    assert bool(got) == (requests[0][1] != 10**9)


def test_nothing_refers_to_a_removed_row(spark, odd_dir, tmp_path):
    raw = RawLayer(spark, odd_dir)
    tables = {t: raw.current(t) for t in RAW_KEYS}
    city = tables["geo_city"].agg(F.min("city_id")).first()[0]
    removed, cleared = C.cascade(tables, RAW_KEYS, [("geo_city", city)], f"{tmp_path}/keys")
    left = C.without(tables, RAW_KEYS, removed, cleared)
    assert removed["geo_city"].count() == 1 and removed["geo_address"].count() > 0
    for table, columns in C.references(tables, RAW_KEYS).items():
        assert left[table].count() == tables[table].count() - removed[table].count() and left[table].columns == tables[table].columns
        for column, parent in columns.items():
            assert left[table].join(removed[parent].toDF(column, *removed[parent].columns[1:]), column, "left_semi").isEmpty()


def test_groups_come_after_their_parents():
    assert C.groups_parents_first({"a": set(), "b": {"a", "c"}, "c": {"b"}, "d": {"c"}, "e": {"d", "a"}}) == [["a"], ["b", "c"], ["d"], ["e"]]
