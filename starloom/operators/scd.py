"""Slowly changing dimensions, computed set-wise.

A dimension load compares each staged row with the key's current version: a
change in a Type 2 column closes the version and opens a new one; otherwise a
change in a Type 1 column overwrites the current version; other columns are
frozen as the version opened them (Type 0).

Replaying one load per landing date would be a loop over thousands of dates.
Instead, every load's effect is derived at once from the key's staged rows in
load order (one row per key and load date):

* after any load, the current version's Type 2 values equal the last staged
  row's, so a version opens exactly where a row's Type 2 values differ from
  the previous row's (a ``lag`` per key);
* a version's Type 1 values are those of its last staged row (later
  overwrites win, and a closing row does not overwrite the version it closes);
* its Type 0 values are those of its opening row.

The window is partitioned by the natural key and holds at most one row per
load date for that key, a bound set by the load calendar, not by data volume.

An incremental load is the same computation with the key's existing current
version prepended as a pseudo-row, so the full load is simply an incremental
load into an empty dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.images import latest_per_key
from starloom.operators.positions import dense_keys

LOAD_DATE = "load_date"


@dataclass(frozen=True)
class ScdSpec:
    """Which columns of a dimension are versioned how.

    ``type1_rides_with_type2``: Type 1 columns change only when a Type 2
    change opens a version (the ELT flavour); otherwise they overwrite.
    """

    natural_key: str
    surrogate_key: str
    type2: tuple[str, ...]
    type1: tuple[str, ...] = ()
    type0: tuple[str, ...] = ()
    type1_rides_with_type2: bool = False
    first_key: int = 1001
    extra: dict = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        return [*self.type0, *self.type2, *self.type1]


def stage_daily(images: DataFrame, key: str, time_col: str = "extracted_at") -> DataFrame:
    """Newest image per key and landing date: what each daily load stages."""
    daily = images.withColumn(LOAD_DATE, F.to_date(time_col))
    return latest_per_key(daily, [key, LOAD_DATE], time_col)


def _any(tests: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def _versions(staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Collapse ordered staged rows (plus pseudo-rows) into versions."""
    k = spec.natural_key
    order = Window.partitionBy(k).orderBy(F.col(LOAD_DATE), F.col("_pseudo").desc())
    first = F.lag(LOAD_DATE).over(order).isNull()
    changed = _any([~F.col(c).eqNullSafe(F.lag(c).over(order)) for c in spec.type2])
    flagged = staged.withColumn("_opens", (first | changed).cast("int"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_ver", F.sum("_opens").over(running))
    opening_cols = [*spec.type0, *spec.type2] + (list(spec.type1) if spec.type1_rides_with_type2 else [])
    latest_cols = [] if spec.type1_rides_with_type2 else list(spec.type1)
    aggs = [
        F.min(LOAD_DATE).alias("effective_date"),
        F.min_by(F.struct(*opening_cols, spec.surrogate_key), F.struct(F.col(LOAD_DATE), F.col("_pseudo") * -1))
        .alias("_open"),
    ]
    if latest_cols:
        aggs.append(F.max_by(F.struct(*latest_cols), F.struct(F.col(LOAD_DATE), F.col("_pseudo") * -1)).alias("_last"))
    grouped = flagged.groupBy(k, "_ver").agg(*aggs)
    cols = [F.col(f"_open.{c}").alias(c) for c in opening_cols] + [F.col(f"_last.{c}").alias(c) for c in latest_cols]
    out = grouped.select(k, "effective_date", F.col(f"_open.{spec.surrogate_key}").alias(spec.surrogate_key), *cols)
    nxt = Window.partitionBy(k).orderBy("effective_date")
    out = out.withColumn("expiry_date", F.lead("effective_date").over(nxt))
    return out.withColumn("is_current", F.col("expiry_date").isNull())


def scd_versions(staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Versions of every staged key from its staged rows alone, without
    surrogate keys (for callers that assign keys their own way)."""
    k, sk = spec.natural_key, spec.surrogate_key
    rows = (staged.select(k, LOAD_DATE, *spec.attributes).withColumn(sk, F.lit(None).cast("long"))
            .withColumn("_pseudo", F.lit(0)))
    return _versions(rows, spec).drop(sk)


def scd_merge(dim: DataFrame | None, staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Apply staged rows (one per key and ``load_date``) to a dimension.

    ``dim`` holds ``surrogate_key, natural_key, attributes, effective_date,
    expiry_date, is_current`` (or is None for a first load).  Keys absent from
    ``staged`` keep their rows untouched; closed versions are never changed.
    New versions get dense surrogate keys after the current maximum.
    """
    k, sk = spec.natural_key, spec.surrogate_key
    attrs = spec.attributes
    rows = staged.select(k, LOAD_DATE, *attrs).withColumn(sk, F.lit(None).cast("long")).withColumn("_pseudo", F.lit(0))
    if dim is None:
        untouched = None
        start = F.lit(spec.first_key).cast("long")
    else:
        touched = staged.select(k).distinct()
        current = dim.filter(F.col("is_current")).join(touched, k, "left_semi")
        pseudo = current.select(k, F.col("effective_date").alias(LOAD_DATE), *attrs, sk).withColumn("_pseudo", F.lit(1))
        rows = rows.unionByName(pseudo)
        untouched = dim.join(current.select(sk), sk, "left_anti")
        start = F.coalesce(dim.agg(F.max(sk)).scalar() + 1, F.lit(spec.first_key).cast("long"))
    versions = _versions(rows, spec)
    keyed = versions.filter(F.col(sk).isNotNull())
    fresh = dense_keys(versions.filter(F.col(sk).isNull()).drop(sk),
                       [k, "effective_date"], sk, start)
    cols = [sk, k, *attrs, "effective_date", "expiry_date", "is_current"]
    out = keyed.select(*cols).unionByName(fresh.select(*cols))
    if untouched is not None:
        out = untouched.select(*cols).unionByName(out)
    return out


def scd_rebuild(dim: DataFrame | None, staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Replace the versions of every staged key by those its history gives.

    ``staged`` holds the whole history of each key it names.  A version that
    the dimension already has (same key and effective date) keeps its
    surrogate key, so loading the same history again, or after a stopped run,
    changes nothing; keys absent from ``staged`` keep their rows.
    """
    if dim is None:
        return scd_merge(None, staged, spec)
    k, sk = spec.natural_key, spec.surrogate_key
    versions = scd_versions(staged, spec).join(dim.select(k, "effective_date", sk), [k, "effective_date"], "left")
    start = F.coalesce(dim.agg(F.max(sk)).scalar() + 1, F.lit(spec.first_key).cast("long"))
    fresh = dense_keys(versions.filter(F.col(sk).isNull()).drop(sk), [k, "effective_date"], sk, start)
    cols = [sk, k, *spec.attributes, "effective_date", "expiry_date", "is_current"]
    untouched = dim.join(staged.select(k).distinct(), k, "left_anti")
    return untouched.select(*cols).unionByName(versions.filter(F.col(sk).isNotNull()).select(*cols)).unionByName(fresh.select(*cols))


def classify_changes(current: DataFrame, staged: DataFrame, key: str, type2: Sequence[str],
                     type1: Sequence[str]) -> DataFrame:
    """Label each staged row ``new``, ``type2``, ``type1`` or ``unchanged``
    against the current row of its key (null-safe, byte-exact)."""
    c = current.select(key, *[F.col(x).alias(f"_cur_{x}") for x in [*type2, *type1]], F.lit(True).alias("_seen"))
    j = staged.select(key, *type2, *type1).join(c, key, "left")
    t2 = _any([~F.col(x).eqNullSafe(F.col(f"_cur_{x}")) for x in type2])
    t1 = _any([~F.col(x).eqNullSafe(F.col(f"_cur_{x}")) for x in type1])
    change = (F.when(F.col("_seen").isNull(), "new").when(t2, "type2").when(t1, "type1").otherwise("unchanged"))
    return j.select(key, change.alias("change"))


def dimension_history(dim: DataFrame, key: str, surrogate_key: str, ids: Sequence[int] | DataFrame,
                      columns: Sequence[str]) -> DataFrame:
    """Versions of the chosen keys in order, labelled current or historical."""
    chosen = dim.filter(F.col(key).isin(*ids)) if not isinstance(ids, DataFrame) else dim.join(ids, key, "left_semi")
    w = Window.partitionBy(key).orderBy("effective_date", surrogate_key)
    return chosen.select(
        key, F.row_number().over(w).cast("int").alias("version_no"),
        F.when(F.col("is_current"), "current").otherwise("historical").alias("status"),
        *columns, "effective_date", "expiry_date")


def scd_integrity(dim: DataFrame, images: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Versioning checks: one current row per key; no overlapping validity
    intervals; keys whose tracked values took several values have several
    versions.  Returns ``(check, observed, expected, passed)`` rows."""
    per_key = dim.groupBy(key).agg(F.count_if(F.col("is_current")).alias("cur"), F.count(F.lit(1)).alias("n"))
    # A version overlaps another if one that started before it ends after its start, or one after it starts before its end.
    end = F.coalesce("expiry_date", F.to_date(F.lit("9999-12-31")))
    w = Window.partitionBy(key).orderBy("effective_date", "_end")
    ordered = dim.select(key, "effective_date", end.alias("_end")).filter("effective_date < _end").select(
        "effective_date", "_end", F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("effective_date").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    overlap = F.coalesce(F.col("_before") > F.col("effective_date"), F.lit(False)) | F.coalesce(F.col("_after") < F.col("_end"), F.lit(False))
    tracked_values = images.select(key, *tracked).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("vals"))
    multi = tracked_values.filter(F.col("vals") > 1).join(per_key, key, "left").filter(
        F.coalesce(F.col("n"), F.lit(0)) < 2)
    one_current = per_key.agg(F.count_if(F.col("cur") != 1).alias("o")).select(F.lit("one_current").alias("check"), "o")
    no_overlap = ordered.agg(F.count_if(overlap).alias("o")).select(F.lit("no_overlap").alias("check"), "o")
    changed = multi.agg(F.count(F.lit(1)).alias("o")).select(F.lit("changed_have_versions").alias("check"), "o")
    out = one_current.unionByName(no_overlap).unionByName(changed)
    return out.select("check", F.col("o").cast("double").alias("observed"), F.lit(0.0).alias("expected"),
                      (F.col("o") == 0).alias("passed"))


def scd2_merge(dim: DataFrame | None, staged: DataFrame, key: str, surrogate_key: str, type2: Sequence[str],
               frozen: Sequence[str] = ()) -> DataFrame:
    """Type 2 only: a change in any ``type2`` column closes the current
    version (expiry = load date) and opens a new one from that date."""
    return scd_merge(dim, staged, ScdSpec(key, surrogate_key, tuple(type2), (), tuple(frozen)))


def scd1_update(dim: DataFrame, staged: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Type 1 only: overwrite ``columns`` on each key's current version with
    the staged values; closed versions keep theirs."""
    new = staged.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    j = dim.join(new, key, "left")
    hit = F.col("is_current") & F.col("_hit").isNotNull()
    out = j
    for c in columns:
        out = out.withColumn(c, F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*dim.columns)
