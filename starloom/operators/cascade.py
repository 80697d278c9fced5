"""Delete rows together with everything that refers to them, through all levels.

Tables are taken parents first, so each is searched once for rows that refer to
removed ones.  Tables that refer to each other, such as stores and their
clerks, are searched in turns until nothing more is found.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_path
from starloom.sources.layers import write_together
from starloom.sources.raw import RAW_KEYS, RawLayer

#: Columns that refer to a table though they aren't named like its key.
OTHER_REFERENCES = {"manager_staff_id": "hrm_staff"}
#: References that are cleared instead when the row they name goes.
OPTIONAL = {("sales_payment", "rental_id")}


def references(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> dict[str, dict[str, str]]:
    """For each table its referring columns and the tables that they name."""
    named = {k[0]: t for t, k in keys.items() if len(k) == 1} | OTHER_REFERENCES
    return {t: {c: named[c] for c in df.columns if named.get(c, t) != t} for t, df in tables.items()}


def groups_parents_first(parents: Mapping[str, set[str]]) -> list[list[str]]:
    """Tables in groups that refer to each other, each group after all that it refers to."""
    above = {t: set(p) for t, p in parents.items()}
    for _ in parents:
        above = {t: a.union(*(above[p] for p in a)) for t, a in above.items()}
    groups = {frozenset({t} | {u for u in a if t in above[u]}) for t, a in above.items()}
    return [sorted(g) for g in sorted(groups, key=lambda g: (len(set().union(*(above[t] for t in g)) | g), sorted(g)))]


def cascade(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], requests: Sequence[tuple[str, int]],
            root: str) -> tuple[dict[str, DataFrame], dict[tuple[str, str], DataFrame]]:
    """Keys of the rows that go with the ``requests`` (table, id), and of those whose optional reference is cleared.

    Both are stored under ``root``.  Requests for rows that don't exist do nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    found, refers = {}, references(tables, keys)
    firm = {t: {c: p for c, p in columns.items() if (t, c) not in OPTIONAL} for t, columns in refers.items()}

    def naming(table: str, column: str, parent: str) -> DataFrame:
        gone = found[parent].select(F.col(keys[parent][0]).alias(column))
        return tables[table].join(gone, column, "left_semi").select(*keys[table])

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    for group in groups_parents_first({t: set(columns.values()) for t, columns in firm.items()}):
        for table in group:
            wanted = [i for t, i in requests if t == table]
            found[table] = store(tables[table].filter(F.col(keys[table][0]).isin(wanted)).select(*keys[table]), f"{table}-asked")
        for turn in itertools.count(1):
            before = {t: found[t].count() for t in group} if len(group) > 1 else None
            for table in group:
                more = [naming(table, c, p) for c, p in firm[table].items()]
                found[table] = store(reduce(DataFrame.unionByName, more, found[table]).distinct(), f"{table}-{turn}")
            if before is None or before == {t: found[t].count() for t in group}:
                break
    cleared = {(t, c): store(naming(t, c, refers[t][c]).join(found[t], list(keys[t]), "left_anti"), f"{t}-cleared-{c}")
               for t, c in sorted(OPTIONAL) if c in refers.get(t, {})}
    return found, cleared


def without(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], removed: Mapping[str, DataFrame],
            cleared: Mapping[tuple[str, str], DataFrame]) -> dict[str, DataFrame]:
    """``tables`` without their removed rows and with cleared references set to null."""
    left = {t: df.join(removed[t], list(keys[t]), "left_anti").select(*df.columns) for t, df in tables.items()}
    for (table, column), rows in cleared.items():
        marked = left[table].join(rows.withColumn("_clear", F.lit(True)), list(keys[table]), "left")
        left[table] = marked.withColumn(column, F.when(F.col("_clear").isNull(), F.col(column))).select(*tables[table].columns)
    return left


def run_cascade_delete(spark: SparkSession, data_dir: str, requests: Sequence[tuple[str, int]] = (("hrm_store", 10),)) -> DataFrame:
    """Every row removed or cleared when the ``requests`` go; the remaining tables are written, the raw ones only read."""
    raw, root = RawLayer(spark, data_dir), scratch_path(spark, "cascade")
    tables = {t: raw.current(t) for t in RAW_KEYS}
    removed, cleared = cascade(tables, RAW_KEYS, requests, f"{root}/keys")
    write_together(spark, f"{root}/left", without(tables, RAW_KEYS, removed, cleared))
    rows = [(t, "removed", df) for t, df in removed.items()] + [(t, "cleared", df) for (t, _), df in cleared.items()]
    category = lambda df: (F.col("category_id") if len(df.columns) > 1 else F.lit(None)).cast("long").alias("category_id")
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.col(RAW_KEYS[t][0]).alias("id"), category(df), F.lit(action).alias("action")) for t, action, df in rows])
