"""Session helpers: building a session, locating shared storage, cutting lineage.

Jobs that store tables or checkpoints write below one shared folder. It is read
from the session: ``spark.panelkit.workDir`` when set, else a ``panelkit``
folder inside ``spark.checkpoint.dir`` (the cluster's reliable storage). Neither
is invented here; :func:`ensure_checkpoint_dir` only registers the configured
folder with the SparkContext so ``DataFrame.checkpoint()`` can use it.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.panelkit.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "panelkit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable folder named by the session, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = _local_fallback(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _local_fallback(spark: SparkSession) -> str:
    """A private scratch folder, only for a single-machine (``local``) session.

    On a cluster every executor must see the folder, so an unset
    ``spark.checkpoint.dir`` is an error there rather than a local guess.
    """
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; panelkit needs a shared folder for "
            "checkpoints and stored tables")
    return tempfile.mkdtemp(prefix="panelkit-")


ensure_checkpoint_dir = checkpoint_dir


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs store."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = checkpoint_dir(spark)
    return posixpath.join(base.rstrip("/"), "panelkit")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the work folder."""
    return posixpath.join(work_dir(spark), *parts)


def source_tag(path: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new folder below the work folder: the last part gets a unique suffix.

    Jobs write every output to a fresh folder, so nothing written earlier is
    ever overwritten or removed.
    """
    *head, last = parts
    return output_path(spark, *head, f"{last}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
