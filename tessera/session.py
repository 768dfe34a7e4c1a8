"""Session construction and shared storage locations.

Jobs that cut lineage or keep stream state need a folder every executor can
reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "4m"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """The catalog tables store UTC instants; jobs that format or bucket times read them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir() ends in a per-context uuid folder; use its parent.
        return current.rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  A local session
    without it gets a private temporary folder; a cluster session without it
    is refused, because a machine-local folder is not visible to executors.
    """
    base = _configured_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="tessera-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per SparkContext).

    Arrow UDFs refer to functions of this package; executors import it from a
    zip that the driver serves with ``addPyFile``.  The zip goes to the shared
    folder, and module state (such as loaded models) then lives once per
    Python worker.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = "tessera.shipped"
    if sc.getLocalProperty(key) == "1" or getattr(sc, "_tessera_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_dir(spark)}/tessera-{uuid.uuid4().hex[:8]}.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        # a remote shared folder: build locally, then let Spark copy it
        local = os.path.join(tempfile.mkdtemp(prefix="tessera-zip-"), "tessera.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(local)
    sc._tessera_shipped = True


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers ``BATCH_BYTES`` at a time, unless the session has a setting of its own.

    Spark otherwise fills a batch with up to 10,000 rows or 64 MB.  Every worker
    holds a batch and its results several times over and keeps that memory
    while it waits for other tasks.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, BATCH_BYTES)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Cuts the lineage (later stages never recompute ``df``), survives lost
    executors, and reads back columnar and compressed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
