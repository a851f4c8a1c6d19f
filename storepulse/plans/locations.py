"""Where jobs write: the output folder and the checkpoint folder of a session.

Both come from the session so a cluster can point them at shared storage:

- `spark.storepulse.output.dir`: tables, exports and stream sinks. When unset, a
  `storepulse` folder inside `spark.sql.warehouse.dir`, which must then be shared
  storage unless Spark runs on one machine.
- `spark.checkpoint.dir`: staging files, stream checkpoints and lineage cuts. When
  unset (as in local runs), `_checkpoints` inside the output folder is set on the
  session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.storepulse.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, exports and stream sinks."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    # A path without a scheme can be shared as well, as a mounted folder is.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/storepulse"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the output folder if unset."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    fallback = output_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_dir(base: str, prefix: str = "run") -> str:
    """A fresh, never-used folder name under `base` for one run's own files."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the checkpoint folder that all executors share."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()
