"""Table-state operators: inserts, upserts, schema evolution, change stamps,
foreign-key actions and referential subsets.

Tables here are immutable files, so each operator returns the next state of
a table; the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import differs


def insert_missing(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add incoming rows whose key is not in the target; existing keys keep
    their target row (``INSERT IGNORE``)."""
    new = incoming.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_by_key(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace target rows with the same key; others append."""
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def evolve_schema(target: DataFrame, schema: StructType) -> DataFrame:
    """Bring a table to a new schema: keep matching columns (cast to the new
    type), add new ones as typed nulls, drop the ones no longer present."""
    have = set(target.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return target.select(*cols)


def stamp_updates(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str], run_ts,
                  stamp_col: str = "last_update") -> DataFrame:
    """Per key of ``after``: changed (new, or any column differs null-safely)
    and the modified time (``run_ts`` when changed, else the old stamp)."""
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in columns], F.col(stamp_col).alias("_b_stamp"),
                      F.lit(True).alias("_seen"))
    j = after.select(*keys, *columns).join(b, list(keys), "left")
    diff = reduce(lambda x, y: x | y, [~F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in columns], F.lit(False))
    changed = F.col("_seen").isNull() | diff
    ts = F.to_timestamp_ntz(F.lit(str(run_ts)))
    return j.select(*keys, changed.alias("changed"), F.when(changed, ts).otherwise(F.col("_b_stamp")).alias("modified_at"))


def fk_violations(child: DataFrame, child_key: str, fk: str, parent: DataFrame, parent_key: str,
                  relation: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent (what a RESTRICT
    constraint would reject)."""
    bad = child.filter(F.col(fk).isNotNull()).join(parent.select(F.col(parent_key).alias(fk)).distinct(), fk,
                                                   "left_anti")
    return bad.select(F.lit(relation).alias("relation"), F.col(child_key).alias("child_id"),
                      F.col(fk).alias("parent_id"))


def apply_fk_actions(child: DataFrame, fk: str, parent_changes: DataFrame, action: str) -> DataFrame:
    """Apply parent key changes to a child table.

    ``parent_changes`` holds ``old_key`` and ``new_key`` (null for a delete).
    ``cascade`` rewrites updated keys and drops children of deleted parents;
    ``set_null`` nulls the key of children of deleted parents.
    """
    ch = parent_changes.select(F.col("old_key").alias(fk), "new_key").withColumn("_hit", F.lit(1))
    j = child.join(ch, fk, "left")
    deleted = F.col("_hit").isNotNull() & F.col("new_key").isNull()
    if action == "cascade":
        out = j.filter(~deleted).withColumn(fk, F.coalesce(F.col("new_key"), F.col(fk)))
    elif action == "set_null":
        out = j.withColumn(fk, F.when(deleted, F.lit(None)).otherwise(F.coalesce(F.col("new_key"), F.col(fk))))
    else:
        raise ValueError(f"unknown action {action!r}")
    return out.select(*child.columns)


def sync_projection(projection: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    deleted: DataFrame | None = None) -> DataFrame:
    """Keep a projection table in step with its base table's changes:
    changed keys take their new values, deleted keys drop out."""
    new = changes.select(*keys, *columns)
    out = upsert_by_key(projection.select(*keys, *columns), new, keys)
    if deleted is not None:
        out = out.join(deleted.select(*keys), list(keys), "left_anti")
    return out


def full_refresh(df: DataFrame, path: str, keep: DataFrame | None = None, partition_by: str | None = None) -> None:
    """Truncate and reload a table folder: write ``df`` (plus the ``keep``
    rows, such as an unknown member) replacing whatever was there."""
    out = df if keep is None else keep.select(*df.columns).unionByName(df)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def referential_subset(roots: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` reachable from the root keys (a semi-join)."""
    return table.join(roots.select(F.col(key)).distinct(), key, "left_semi")


__all__ = ["differs"]
