"""Session settings and the shared working folder for jobs that write tables.

Jobs that write (clean tables, history partitions, stream sinks) put their
output under the cluster's shared checkpoint folder, read from the session as
`spark.checkpoint.dir`. Only a local session without that setting gets a fresh
folder of its own, as in tests; a cluster session without it is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC dates, adaptive execution with skew
# handling, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "loanbook") -> SparkSession:
    """A local session with the library's settings, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="loanbook-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a writing job under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
