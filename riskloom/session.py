"""Session helpers: a tuned local session and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes and splits skewed partitions; the session clock is UTC so that the few
# zone-aware conversions are explicit.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of intermediate results are removed once the
    # DataFrames that read them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "riskloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs.

    On a cluster the folder must be the shared one named in
    ``spark.checkpoint.dir``; a machine-local folder would vanish with the
    executor that wrote it.  Local sessions without a setting get a fresh
    folder under the system temp dir.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session: the server holds the setting
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several outputs: every consumer
    reads the written rows instead of recomputing them, and a lost executor
    does not force the whole lineage to be replayed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
