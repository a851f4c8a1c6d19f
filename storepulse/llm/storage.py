"""Cutting lineage through the checkpoint folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the session's checkpoint folder.

    The folder is `spark.checkpoint.dir`; only where that is unset is it set, to a
    folder in the warehouse.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        conf = df.sparkSession.conf
        context.setCheckpointDir(
            conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir") + "/_checkpoints"
        )
    return df.checkpoint()
