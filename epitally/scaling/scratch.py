"""Checkpoints and intermediate results, kept on shared storage to survive executor loss."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from epitally.errors import EpitallyError
from epitally.session import setting


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. There is no safe guess, so it must be set."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise EpitallyError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    # Re-alias the columns to avoid ambiguous references when the result is joined back to ``df``.
    return df.toDF(*df.columns).checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each action in this context ends, not at garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
