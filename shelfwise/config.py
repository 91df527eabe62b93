"""Session-level locations used by jobs that write.

Jobs never invent machine-local paths.  Durable intermediate data (checkpoints,
streaming progress, refresh state) lives under ``spark.checkpoint.dir`` when
the cluster names one; exports default to a folder beside the catalog
warehouse.  Both can be overridden per session:

* ``shelfwise.output.dir`` -- root for CSV extracts.
* ``shelfwise.state.dir``  -- root for streaming checkpoints and refresh state.
* ``shelfwise.checkpoint.dir`` -- where checkpoints go when the session names no
  ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shelfwise.output.dir"
STATE_DIR_CONF = "shelfwise.state.dir"
CHECKPOINT_DIR_CONF = "shelfwise.checkpoint.dir"

# Layout version of streaming checkpoints and refresh state; a change of
# their schema starts from fresh state instead of an incompatible one.
STATE_LAYOUT = "v3"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _warehouse(spark: SparkSession) -> str:
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The stable base folder of checkpoints: ``spark.checkpoint.dir`` where the
    cluster names one, else a folder inside the catalog warehouse (a shared
    location), which is then also set on the session's context."""
    base = _conf(spark, "spark.checkpoint.dir") or _conf(spark, CHECKPOINT_DIR_CONF)
    if base is None:
        base = _warehouse(spark) + "/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_CONF, base)
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
        remove_at_exit(spark, context.getCheckpointDir())
    return base


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Let the file system remove the folder ``path`` when the application ends.
    Only for folders that the application has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that
    later steps read it back even after executors are lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint folder;
    smaller than a checkpoint where there are many rows.  The table lasts as long
    as the application."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/shelfwise_tables/{uuid4().hex}"
    df.write.parquet(path)
    remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for CSV extracts."""
    return (_conf(spark, OUTPUT_DIR_CONF) or _warehouse(spark) + "/shelfwise_exports").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Root folder for streaming checkpoints and incremental refresh state."""
    explicit = _conf(spark, STATE_DIR_CONF)
    if explicit:
        return f"{explicit.rstrip('/')}/{STATE_LAYOUT}"
    return f"{checkpoint_dir(spark).rstrip('/')}/shelfwise_state/{STATE_LAYOUT}"


def source_tag(data_dir: str) -> str:
    """Short stable tag for an input location, so outputs of different inputs
    never share a checkpoint or a table."""
    return hashlib.sha1(str(data_dir).rstrip("/").encode("utf-8")).hexdigest()[:12]
