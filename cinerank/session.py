"""Session helpers: the shared work folder and a session builder for local use.

Jobs that write tables, models or stream checkpoints put them under the folder that
the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, S3, ...) on a cluster. Only a local-mode session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in local
    mode, a fresh temporary folder is created and set as the checkpoint directory;
    a cluster session without the setting is an error, because a machine-local
    folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isEmpty():
        return str(current.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cinerank jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-"))
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for state that outlives one run (published lists, models).

    Keyed by the input folder, so jobs over the same tables share their state.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/store/{key}/{name}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cinerank") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
