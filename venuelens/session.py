"""Session helpers: a sensible local session and the shared work folder.

Jobs write stage tables, fitted models and stream checkpoints below one work
folder.  On a cluster that folder must be shared storage, so it is taken from
the session: ``venuelens.workspace`` if set, else ``spark.checkpoint.dir``.
Only a local-mode session without either setting gets a fresh temporary
folder, recorded as ``venuelens.workspace`` so that every job of the session
shares it.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "venuelens.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "venuelens") -> SparkSession:
    """Build (or reuse) a local session with adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("VENUELENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage tables, models and checkpoints.

    Reads the session settings; creates a temporary folder only for a
    local-mode session that has none, and records it in the session.
    """
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} (or {WORKSPACE_CONF}) to a shared folder before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="venuelens-")
        # spark.checkpoint.dir is fixed at start-up; record the folder in the library's own setting.
        spark.conf.set(WORKSPACE_CONF, root)
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Point the SparkContext's checkpoint folder at the shared folder if unset.

    Iterative learners (boosted trees) cut their lineage through it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    base = root or spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(WORKSPACE_CONF, None)
    if base:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """A digest of this package's sources (as imported), so stage tables of older code are never reused."""
    digest = hashlib.sha1()
    pkg = os.path.dirname(os.path.abspath(__file__))
    for folder, _dirs, files in sorted(os.walk(pkg)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, pkg).encode())
                with open(path, "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()[:12]
