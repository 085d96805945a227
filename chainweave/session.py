"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "chainweave.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chainweave") -> SparkSession:
    """A local session with the settings the jobs are written for.

    Cluster deployments set the same options in their own session config:
    UTC session time, ANSI mode, adaptive execution with skew handling.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``chainweave.output.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local session without either gets a fresh
    folder of its own, and it is registered as the checkpoint folder so later
    jobs in the session agree on it.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or chainweave.output.dir) to a shared folder "
            "before running jobs that write tables"
        )
    folder = tempfile.mkdtemp(prefix="chainweave-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never overwrite each other."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, name) if "://" not in folder else f"{folder}/{name}"


SHIPPED_CONF = "chainweave.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Python code that runs inside tasks (the node fetchers) imports the package
    there.  Deployments that install the package on every executor need
    nothing; otherwise the package is zipped on the Spark driver and added with
    ``addPyFile``, Spark's own way of shipping Python code to executors.
    """
    if spark.conf.get(SHIPPED_CONF, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="chainweave-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "chainweave"), "zip", root_dir=os.path.dirname(package_dir), base_dir="chainweave"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_CONF, "true")
