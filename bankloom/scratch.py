"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bankloom.sources.filesystem import Folder

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a per-process temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="bankloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    root = _temporary_root.get() or get_checkpoint_root(spark)
    return f"{root}/bankloom-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet and reading it back.

    Unlike caching, this truncates the lineage, gives the planner accurate size statistics, and
    allows column pruning in downstream reads.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created within this context."""
    parent = Folder(spark, _temporary_root.get() or get_checkpoint_root(spark))
    with parent.temporary_subfolder("bankloom-work") as scratch_dir:
        token = _temporary_root.set(scratch_dir)
        try:
            yield
        finally:
            _temporary_root.reset(token)
