"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave the setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/clickgrove-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty temporary directory under the shared directory and delete it on exit."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(new_scratch_path(spark))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    try:
        yield path.toString()
    finally:
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint, which also pins its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="clickgrove-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
