"""Session helpers: a tuned local session for tests and a shared scratch area.

The library never invents a scratch folder on a cluster. Lineage is cut with
``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a fresh folder under the
system temp directory (the situation of unit tests and notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(cores: str = "*", app: str = "costweave") -> SparkSession:
    """Return a local session with the settings this library is tested with."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", os.environ.get("COSTWEAVE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for a local session.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; the
    library refuses to guess one there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running allocation jobs"
        )
    folder = tempfile.mkdtemp(prefix="costweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for written intermediates."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/costweave-{label}-{uuid.uuid4().hex[:12]}"
