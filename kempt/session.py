"""Session helpers: a configured SparkSession, the shared work folder and materialisation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "kempt", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the transforms rely on.

    UTC session time, adaptive execution (runtime coalescing, skew-join splitting and broadcast
    conversion) and no web UI.  ``shuffle_partitions`` should be sized so that one shuffle
    partition of the largest stage fits an executor's memory (roughly input bytes / 128 MB).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The folder every executor can reach, as set by ``spark.checkpoint.dir``.

    On a single-machine (``local``) master with no setting, a fresh folder is made and set, since
    there every task shares the machine's disk.  On a cluster nothing is guessed: None.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kempt-"))
        return sc.getCheckpointDir()
    return None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for outputs and streaming checkpoints of a job."""
    base = shared_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return "/".join([base.rstrip("/"), "kempt", *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def input_key(path: str) -> str:
    """A short stable name for an input location, so that work folders (stream checkpoints
    above all) are never shared between different inputs."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: a reliable checkpoint into the shared folder when one is set,
    otherwise a disk-backed persist (recomputed from lineage if an executor is lost)."""
    if shared_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy row-local work, only when needed.

    A large input already arrives in many scan partitions and is left alone (no shuffle).  A
    small one can arrive as a single partition (one Parquet row group, one file), which would
    put all the regex work on one core; it is then redistributed round-robin.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
