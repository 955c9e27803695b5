"""Scratch space and file system helpers for the directory shared by all executors.

Intermediate results are written to shared storage rather than kept on executors, so they survive executor loss.
"""

import tempfile
import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from openslip.errors import SettingsError
from openslip.session import is_local_mode


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may do without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="openslip-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a directory or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a folder, inside the shared one, that does not exist yet."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, in the form Spark uses to report file paths."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_plain_path(spark: SparkSession, location: str) -> str:
    """Strip the scheme and host from a location. Locations outside the default file system are returned unchanged."""
    plain_path = _resolve_hadoop_path(spark, location)[1].toUri().getPath()
    return (
        plain_path if to_uri(spark, plain_path) == to_uri(spark, location) else location
    )


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory if it does not exist, and return its location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return location


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a location's immediate subdirectories."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    )


def list_file_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the files directly under a location, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isFile())


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_once(spark: SparkSession, location: str, text: str) -> bool:
    """Write a small file atomically. If it already exists, leave it unchanged and return False."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = _resolve_hadoop_path(
        spark, f"{path.getParent().toString()}/_{make_unique_name('draft')}"
    )[1]
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not file_system.exists(path) and file_system.rename(temp_path, path):
        return True
    file_system.delete(temp_path, False)
    return False


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Scratch:
    """A unique scratch directory for one job's intermediate tables.

    When used as a context manager, it deletes the directory on exit. Otherwise, the
    directory is left in place so that results can be read later.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_folder(spark, prefix)

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{make_unique_name('part')}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back to truncate its lineage."""
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Both paths must be inside the scratch directory."""
        file_system, path = _resolve_hadoop_path(self._spark, source)
        in_scratch_dir = all(
            location.startswith(f"{self._folder}/") for location in (source, target)
        )
        if not (
            in_scratch_dir
            and file_system.rename(path, _resolve_hadoop_path(self._spark, target)[1])
        ):
            raise OSError(f"{source} cannot be renamed to {target}.")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)
