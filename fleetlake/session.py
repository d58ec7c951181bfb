"""Session settings and the shared working folder.

All fleetlake jobs compute in UTC. Jobs that must persist intermediate
results (lineage cuts, replayed histories, stream sinks) write under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "fleetlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates and hours in every report are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    when neither is set in a local session, as in tests, a fresh local folder is
    created and registered so that later calls agree; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_FOLDER.get("path")
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not folder:
        folder = tempfile.mkdtemp(prefix="fleetlake-")
        _LOCAL_FOLDER["path"] = folder
        try:
            spark.sparkContext.setCheckpointDir(folder)
        except Exception:
            pass
    return folder.rstrip("/")


_LOCAL_FOLDER: dict[str, str] = {}


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/fleetlake/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage: write ``df`` as a parquet table in a new folder under the
    shared checkpoint folder and read it back.

    Plans that read the result several times then do not redo the work (for
    example decoding every message), and a lost executor does not force a
    recomputation from the raw input. Unlike ``checkpoint()`` on data that is
    not cached, the input is computed once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
