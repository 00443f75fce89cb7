"""Intermediate results stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from earshot.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None and not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for table `name`: under `output_dir` if set, else a unique shared path."""
    return f"{output_dir}/{name}" if output_dir else new_folder_path(spark, name)


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` eagerly so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchTables:
    """Temporary tables for an iterative job, deleted when the `with` block exits.

    Unlike checkpointing, writing a table also resets the optimizer's size estimates, which would
    otherwise compound across iterations.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder_path(spark, "scratch")
        self._files = FileSystem(spark, self._folder)
        self._files.make_folder(self._folder)
        self._paths: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.discard(self._folder)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, dropping any previous table called `name`."""
        path = f"{self._folder}/{name}-{uuid4().hex}"
        self._files.make_folder(path)
        df.write.parquet(path, mode="append")
        if name in self._paths:
            self._files.discard(self._paths[name])
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)
