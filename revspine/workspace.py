"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from revspine import filesystem
from revspine.session import with_settings

# Shuffle files are not needed once a table is written. Without this setting they remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revspine-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/revspine/{purpose}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's output path under ``output_dir``, or under a new scratch directory if none is given.

    A job resumes from an earlier run only if it is given the same ``output_dir``.
    """
    return f"{output_dir or new_scratch_folder(spark, 'trial')}/{name}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that stores intermediate tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder = new_scratch_folder(spark, f"{purpose}-steps")
        self._numbers = count(1)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = filesystem.resolve_path(self._spark, self._folder)
        fs.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only valid inside the ``with`` block."""
        path = f"{self._folder}/{next(self._numbers)}"
        with with_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it remains readable after the ``with`` block exits."""
        with with_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(df, self._purpose)
