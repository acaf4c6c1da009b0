"""Session and work-folder helpers.

Jobs that cut lineage or write intermediate tables use the shared folder named
by ``spark.checkpoint.dir``.  On a cluster that setting points at shared
storage; when it is unset in local mode, a private folder is created
and registered as the checkpoint folder of this session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hybridrec") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="hybridrec-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared work area for one run of a job.

    The folder is unique per call, so a job never writes over another run's
    intermediate tables.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    name = "-".join(p for p in parts if p) or "run"
    return f"{base}/hybridrec-work/{name}-{uuid.uuid4().hex[:12]}"


def default_output(spark: SparkSession, name: str) -> str:
    """Default location of a job's named output table (stable across runs)."""
    base = spark.conf.get("hybridrec.output.dir", None)
    if not base:
        base = (spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)).rstrip("/")
        base = f"{base}/hybridrec-output"
    return f"{base}/{name}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"
