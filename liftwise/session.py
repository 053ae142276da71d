"""Session helpers: the shared folder for written tables and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster shares for checkpoints and intermediate tables.

    It is read from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a private folder of its own, so a cluster job never writes to a
    machine-local path.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if "/" in current else current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="liftwise-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable, pointing it into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job that writes tables."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "liftwise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as `--py-files` would), for jobs
    whose Python functions run on executors. Spark hands the archive to the executors, so the
    folder where it is packed need not be shared."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="liftwise-py-"), "liftwise-package.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
