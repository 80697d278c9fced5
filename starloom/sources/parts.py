"""Tables whose parts are replaced independently, version by version.

A part is the rows that share a value of one column: a month, a hash bucket.
Rows lie under ``data/batch_id=<version>/<column>=<value>``, and each version's
manifest names, for every part, the version that holds its rows.  A load writes
only the parts it changed and never a folder it reads from, so repeating a load
of the same version ends in the same table.

Nothing is deleted: ``superseded`` lists the folders that a cleaning job may
remove, keeping those that readers and a repeated load still need.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.landing import committed_batches, file_system

MANIFEST = "part string, version string, schema string"
_NULL = "__HIVE_DEFAULT_PARTITION__"


class PartedTable:
    """Versions are strings that sort in the order of their loads."""

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.spark, self.root, self.column = spark, root, column

    def versions(self) -> list[str]:
        return [v.rsplit("batch_id=", 1)[1] for v in committed_batches(self.spark, f"{self.root}/manifest")]

    def _manifest(self, version: str) -> list:
        # One row per part: bounded by the number of months or buckets.
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest/batch_id={version}").collect()

    def _part(self, value) -> str:
        return f"{self.column}={_NULL if value is None else value}"

    def _folders(self, version: str) -> list[str]:
        fs, path = file_system(self.spark, f"{self.root}/data/batch_id={version}")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [n for n in names if n.startswith(f"{self.column}=")]

    def read(self, values: Iterable | None = None, before: str | None = None) -> DataFrame | None:
        """The table, or its parts of ``values``, as of the last version (before one); None if there is none."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return None
        rows = self._manifest(versions[-1])
        wanted = None if values is None else {self._part(v) for v in values}
        paths = [f"{self.root}/data/batch_id={r.version}/{r.part}" for r in rows if r.part and (wanted is None or r.part in wanted)]
        schema = StructType.fromJson(json.loads(rows[0].schema))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths).select(*schema.names)

    def replace(self, rows: DataFrame, values: Iterable | None, version: str) -> None:
        """Write ``rows`` as the parts of ``values`` (all parts if None); other parts stay as they are."""
        rows.hint("rebalance", self.column).write.mode("overwrite").partitionBy(self.column).parquet(f"{self.root}/data/batch_id={version}")
        before = [v for v in self.versions() if v < version]
        gone = {self._part(v) for v in values or ()}
        held = {r.part: r.version for r in self._manifest(before[-1]) if r.part and r.part not in gone} if before and values is not None else {}
        held |= dict.fromkeys(self._folders(version), version)
        schema = rows.schema.json()
        manifest = [(p, v, schema) for p, v in sorted(held.items())] or [(None, None, schema)]
        self.spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifest/batch_id={version}")

    def superseded(self, keep: int = 2) -> list[str]:
        """Part folders that none of the last ``keep`` versions uses."""
        versions = self.versions()
        used = {(r.version, r.part) for v in versions[-keep:] for r in self._manifest(v)}
        return [f"{self.root}/data/batch_id={v}/{p}" for v in versions for p in self._folders(v) if (v, p) not in used]
