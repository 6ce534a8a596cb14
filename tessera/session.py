"""Spark session settings and the shared working folder of the jobs.

Jobs write their outputs (indexed pings, profiles, models, journals) below one
working folder.  On a cluster that folder must be shared storage, so it is taken
from the session: ``spark.tessera.workdir`` if set, else a ``tessera`` folder
inside ``spark.checkpoint.dir``.  Only a local-mode session without either
setting gets a fresh temporary folder, which is then recorded in the session as
its checkpoint folder so every later job of the session uses the same place.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.tessera.workdir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow transfer for the few vectorised Python helpers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a temporary one only in local mode.

    ``spark.checkpoint.dir`` names the shared folder; Spark checkpoints go to a
    per-application subfolder of it, and this returns the shared folder itself.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORKDIR_CONF}) to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def workdir(spark: SparkSession) -> str:
    """Root folder of every job output written by this library.

    ``spark.tessera.workdir`` if set, else ``<spark.checkpoint.dir>/tessera``, so
    outputs of one session (a saved model, a journal) are found by the next.
    """
    root = spark.conf.get(WORKDIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/tessera"
        spark.conf.set(WORKDIR_CONF, root)
    return root


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Output folder of one job for one input folder.

    Outputs of different input folders never mix: the folder name carries a
    short digest of the fully qualified input path.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha1(str(files.makeQualified(path)).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return "/".join([workdir(spark).rstrip("/"), f"{name}-{digest}", *parts])
