"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartloom.storage import files

_scoped_resources: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one.

    It then gets a temporary folder, which lasts until the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="cartloom-")).as_uri()
    file_system, hadoop_path = files.resolve_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return files.join(
        get_scratch_root(spark), "cartloom", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame backed by the written files.

    This truncates lineage, enables column pruning and gives the optimizer accurate size statistics. The
    files are deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if (resources := _scoped_resources.get()) is not None:
        resources.append((file_system, hadoop_path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files :func:`materialize` wrote in this scope. Results must not depend on them."""
    resources = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for file_system, hadoop_path in resources:
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
