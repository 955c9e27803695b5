"""Represent files as DataFrame rows and open them inside tasks.

A file row has either the ``uri`` of a file in storage or inline ``content`` from a table. Stored files are listed
and read through ``pyarrow.fs``, because Spark's readers skip empty and hidden files.
"""

import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from openslip.errors import DeliveryError, StorageError
from openslip.session import get_task_count
from openslip.workspace import to_uri

FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "uri": pa.string()}
)
UNNUMBERED_FILE_ID = 2**63 - 1

_BYTES_PER_TASK = 32 * 1024**2
_BUFFER_BYTES = 4 * 1024**2
_ROWS_PER_BATCH = 64


def list_files(spark: SparkSession, location: str) -> pa.Table:
    """Recursively list the files at a path, URI or glob, with their relative ``path``, ``size_bytes`` and ``uri``."""
    uri = to_uri(spark, location)
    file_system, root = resolve_file_system(uri)
    patterns = []
    while (
        root_info := file_system.get_file_info(root)
    ).type == FileType.NotFound and re.search(r"[*?[]", root):
        (root, pattern), uri = posixpath.split(root), posixpath.dirname(uri)
        patterns.insert(0, pattern)
    if root_info.is_file:
        return pa.table(
            [[root_info.base_name], [root_info.size], [uri]], FILE_LISTING_SCHEMA
        )
    entries = file_system.get_file_info(
        FileSelector(root, allow_not_found=True, recursive=True)
    )
    size_by_path = {
        posixpath.relpath(entry.path, root): entry.size
        for entry in entries
        if entry.is_file
    }
    paths = sorted(
        path for path in size_by_path if _matches_glob_prefix(path.split("/"), patterns)
    )
    if root_info.type == FileType.NotFound or (patterns and not paths):
        raise DeliveryError(f"The location {location} does not exist.")
    return pa.table(
        [
            paths,
            [size_by_path[path] for path in paths],
            [f"{uri}/{path}" for path in paths],
        ],
        FILE_LISTING_SCHEMA,
    )


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the result of ``list_files`` as a DataFrame."""
    return spark.createDataFrame(list_files(spark, location))


def _matches_glob_prefix(segments: list[str], patterns: list[str]) -> bool:
    return len(segments) >= len(patterns) and all(map(fnmatchcase, segments, patterns))


def assign_file_ids(files_df: DataFrame, id_column: str) -> DataFrame:
    """Set ``id_column`` to the first number in each file name, or ``UNNUMBERED_FILE_ID``. Files sort by ID and ``path``.

    A file's sort key therefore depends only on its own name, regardless of which other files are delivered or when.
    """
    file_number = F.regexp_extract(
        F.substring_index("path", "/", -1), r"(?:^-)?\d+", 0
    ).try_cast("long")
    return files_df.withColumn(
        id_column, F.coalesce(file_number, F.lit(UNNUMBERED_FILE_ID))
    )


def estimate_task_count(files_df: DataFrame) -> int:
    """Estimate the task count from total file size. For inline content, the partition count already reflects size."""
    if "uri" in files_df.columns:
        num_tasks = (
            files_df.agg(F.sum("size_bytes")).first()[0] or 0
        ) // _BYTES_PER_TASK
    else:
        num_tasks = files_df.rdd.getNumPartitions()
    return max(num_tasks, get_task_count(files_df.sparkSession))


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style (unescaped) URI."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    )
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


def open_file(content: bytes | None, uri: str | None) -> BinaryIO:
    """Open a file row as a seekable binary stream."""
    return (
        io.BytesIO(content)
        if uri is None
        else io.BufferedReader(_StoredFile(uri), _BUFFER_BYTES)
    )


class _StoredFile(io.RawIOBase):
    """A file that raises I/O failures as ``StorageError``, so they trigger a task retry and are not mistaken for corruption."""

    _file = None

    def __init__(self, uri: str):
        self._uri, self._position = uri, 0
        with self._blaming_storage():
            file_system, path = resolve_file_system(uri)
            self._file = file_system.open_input_file(path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        with self._blaming_storage():
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    @contextmanager
    def _blaming_storage(self) -> Iterator[None]:
        try:
            yield
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"{self._uri} cannot be read: {error}") from error


def expand_rows(
    df: DataFrame, expand_fn: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map ``expand_fn`` over the rows of ``df``, each of which represents a whole file or archive member."""
    arrow_schema = to_arrow_schema(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = (
                output_row for row in batch.to_pylist() for output_row in expand_fn(row)
            )
            for output_batch in batched(output_rows, _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return df.mapInArrow(expand_batches, schema)
