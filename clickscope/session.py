"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that this process named for its own intermediate tables.
_named_here: set[str] = set()

#: Settings every job relies on.  Adaptive execution re-plans joins at run time
#: (broadcasting small aggregate tables, splitting skewed partitions of hot
#: addresses); the UI stays off because no job needs a web server.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "clickscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, never to a
    machine-local temporary folder.  The setting must come from the cluster; a
    missing setting is an error rather than a silent local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/clickscope/{label}-{uuid.uuid4().hex[:12]}"
    _named_here.add(path)
    return path


def write_scratch(table: DataFrame, label: str) -> str:
    """Write ``table`` to a new folder under the shared checkpoint folder and return its path.

    The shuffle files of the write go as soon as it ends; otherwise they would fill the executors'
    disks until the driver next collects garbage.
    """
    spark, setting = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = scratch_path(spark, label), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that nothing reads any more; only folders named by this process's
    :func:`scratch_path` can be removed."""
    if path not in _named_here:
        raise ValueError(f"not an intermediate folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _named_here.discard(path)


def remove_checkpoint(spark: SparkSession, path: str) -> None:
    """Delete a checkpoint that this session wrote and that nothing reads any more."""
    own = spark.sparkContext.getCheckpointDir()
    if not own or not path.startswith(own.rstrip("/") + "/"):
        raise ValueError(f"not a checkpoint of this session: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
