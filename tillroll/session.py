"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, ANSI errors instead of
# silent NULLs, and adaptive execution so join strategy, skew splitting and
# partition coalescing are decided from runtime statistics.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_DIR_SETTING = "tillroll.lake.dir"


def build_session(master: str | None = None, app_name: str = "tillroll", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


# Settings a job needs whatever session it is handed: calendar days and month
# boundaries are UTC, arithmetic errors raise instead of yielding NULL, and
# adaptive execution decides broadcast versus shuffle from measured sizes and
# splits skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# A task reads about this many compressed bytes of a file or shuffle, which grow several times over when it sorts or groups them.
PARTITION_BYTES = 16 << 20


def size_partitions(spark: SparkSession, source_dir: str) -> None:
    """Let scans and shuffles have more partitions for larger input, so a task's memory doesn't grow with the tables.

    Adaptive execution joins small partitions but never splits the fixed number of them. A partition size set for the session is kept.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    size = files.getContentSummary(path).getLength() if files.exists(path) else 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // PARTITION_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    for setting in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, str(PARTITION_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
    )


def lake_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``tillroll.lake.dir`` or a folder under the checkpoint dir."""
    configured = spark.conf.get(LAKE_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/tillroll-lake"


def table_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Where a job keeps its tables and checkpoints for one source folder, the same on every run."""
    source = source_dir.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{lake_root(spark)}/{source.rpartition('/')[2]}-{digest}/{job}"
