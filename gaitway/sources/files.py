"""File system helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can access."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def contains_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any files, searching recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listFiles(hadoop_path, True).hasNext()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or one contains the other, since writing the target would destroy the input."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (source, target))
    source_uri, target_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in resolved
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"the target {target} overlaps the source {source}")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder for working data that every executor can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaitway-"))
    return spark.sparkContext.getCheckpointDir()


@dataclass
class ScratchFolder:
    """A new, uniquely named folder under ``parent``. This is the only kind of folder that the library deletes."""

    spark: SparkSession
    parent: str
    prefix: str
    path: str = field(init=False)

    def __post_init__(self) -> None:
        self.path = f"{self.parent}/{self.prefix}-{uuid.uuid4().hex}"
        make_folder(self.spark, self.path)

    def discard(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def create_run_folder(spark: SparkSession, job: str) -> str:
    """Create a folder under the shared directory for the tables, topics and checkpoints of one job run."""
    return ScratchFolder(spark, shared_folder(spark), job).path


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
