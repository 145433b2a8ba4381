"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# partition counts from runtime statistics and splits skewed join partitions,
# which matters because one house account carries a large share of the lines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillsight", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` is the starting number of partitions of a shuffle;
    adaptive execution merges small ones. Size it so a partition of the
    largest line-level shuffle holds about 128 to 256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is taken from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. Only a local-mode session without one gets a fresh temporary
    folder; on a cluster the setting is required, because a folder on one
    machine is not visible to the executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="tillsight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty location under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tillsight/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for intermediate results that several branches of a job read, so
    the large input behind them is scanned once. A checkpoint in shared
    storage survives the loss of the executors that computed it. An eager
    checkpoint computes the rows once, while writing them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
