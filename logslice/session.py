"""Where jobs keep the files they write: output folders, stream checkpoints, cut lineage.

Everything lives under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is missing on a local master does the library choose a folder of
its own (as in tests); on a cluster it asks for the setting instead of guessing a path that
other executors could not see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (e.g. under Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_dir(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = _context(spark)
    if sc is None:
        return None
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or None


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session, set only when the session has none."""
    base = _configured_dir(spark)
    if base:
        return base.rstrip("/")
    sc = _context(spark)
    master = spark.conf.get("spark.master", None) or (sc.master if sc is not None else "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="logslice-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any file system that Spark reaches is a folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path for one job run (``purpose`` names it)."""
    base = shared_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured folder when present."""
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
