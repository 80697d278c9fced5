"""Session helpers: a sensible local session and a shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PART = 200_000


def local_session(app: str = "starloom", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    no web UI, UTC session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run or a test) a private temporary
    folder is created and registered, so ``DataFrame.checkpoint`` and the
    scratch tables below always land in a reliable, shared location on a
    cluster and never in a machine-local folder there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="starloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def sized_parts(df: DataFrame) -> int:
    """Parts for shuffling ``df``: the session's number, or more if those
    would hold over ``ROWS_PER_PART`` rows each.  A task's memory then stays
    the same when the table grows."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_PART))


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are set so each holds about ``target_partition_bytes``
    (at least twice the cores), scan splits match that size, and adaptive
    execution may coalesce small partitions and split skewed ones in joins.
    """
    shuffle = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }
