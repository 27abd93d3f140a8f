"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airside.session import is_local_mode
from airside.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).create_temporary("airside")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    return f"{_get_application_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage, so multiple consumers share one computation. Unlike caching, it
    survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
