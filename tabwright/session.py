"""Session construction and the shared storage folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "tabwright",
) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time keeps timestamp arithmetic zone-free, AQE re-plans
    joins and coalesces small shuffles at run time, and the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and (master or "").startswith("local"):
        shuffle_partitions = os.cpu_count() or 8
    if shuffle_partitions:  # a cluster keeps its own setting
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured folder is the stable root (Spark itself checkpoints into
    a per-application sub-folder of it, which changes on every run; job
    tables must not, so restarts find them).  Only a local session without
    one gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-ckpt-"))
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")


def job_path(spark: SparkSession, job: str, name: str, data_dir: str) -> str:
    """A stable folder for one table of one job over one input folder.

    The same job over the same input always lands in the same place, so a
    restarted run finds what an earlier attempt wrote.  The folder carries
    the library version: saved models, load logs and stream checkpoints of
    another version are never resumed.
    """
    from tabwright import __version__

    address = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(address.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tabwright-{__version__}/{job}/{digest}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; re-running a job replaces its result."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, spark: SparkSession, job: str, name: str, data_dir: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts lineage at an expensive, reused intermediate: later stages re-read
    a few files instead of recomputing the plan, and a lost executor costs
    one re-read instead of a recomputation.
    """
    path = job_path(spark, job, name, data_dir)
    write_table(df, path, partition_by)
    back = spark.read.parquet(path)
    if partition_by:
        back = back.select(*df.columns)
    return back
