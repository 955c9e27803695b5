"""Read ZIP archives member by member.

``archives_df`` has an ``archive_id`` and an optional ``path``, which together uniquely identify an archive, plus
the ``content`` or ``uri`` column of a file row.

A first pass reads the central directories. Members are then shuffled while still compressed, so that a single
bulk export is decompressed by many tasks. An individual member is not splittable and must be decompressed by one
task; the records of a large member are repartitioned as soon as they are parsed.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openslip.datasets import ARCHIVE_COLUMNS, DATASETS, OPENS, RECEIPTS, match_datasets
from openslip.session import get_task_count
from openslip.sources.csv_blocks import (
    BLOCK_COLUMNS,
    Unreadable,
    get_large_csv_threshold,
    parse_blocks,
    read_blocks_until_error,
    read_blocks_all_or_nothing,
)
from openslip.sources.files import (
    expand_rows,
    assign_file_ids,
    open_file,
    read_files,
    estimate_task_count,
)

NOT_ZIP = "not_zip"
DAMAGED = "damaged"

_MEMBER_SCHEMA = "archive_id long, archive_path string, member_no long, member string, size_bytes long"
_ENTRY_SCHEMA = "fault string, method int, crc long, packed_bytes long, offset long, content binary, uri string"
# ZIP local file header: the signature, and the lengths of the file name and extra field that follow.
_LOCAL_HEADER = "<4s22xHH"
_LOCAL_HEADER_BYTES = 30
_DECOMPRESSION_BUFFER_BYTES = 64 * 1024
# Exceptions that decoders raise on corrupt input. Storage failures are not among them.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per archive at a local path or object store URI, which may be a file, folder or glob."""
    return assign_file_ids(read_files(spark, location), "archive_id")


def with_archive_path(archives_df: DataFrame) -> DataFrame:
    """Add the ``archive_path`` column, which propagates an archive's ``path`` to its records."""
    path = F.col("path") if "path" in archives_df.columns else F.lit(None)
    return archives_df.withColumn("archive_path", path.cast("string"))


def list_members(archives_df: DataFrame) -> DataFrame:
    """List the entries of every readable ZIP directory, flagging the datasets that each belongs to."""
    return (
        _read_zip_directories(archives_df, with_content=False)
        .where(F.isnotnull("member_no"))
        .select("archive_id", "member_no", "member", "size_bytes")
        .withColumns(
            {
                "is_receipts": RECEIPTS.claims("member"),
                "is_opens": OPENS.claims("member"),
            }
        )
    )


def read_member_blocks(archives_df: DataFrame, whole: bool = True) -> DataFrame:
    """Read the record blocks of all dataset members, repeated for each ``dataset`` that a member matches.

    An unreadable member produces a single row with its ``fault``. If ``whole`` is false, blocks parsed before the
    error may also be returned, which avoids reading large members twice. Every archive also produces one
    row with a null ``member_no``, whose ``fault`` is ``not_zip`` if the archive has no central directory.
    """
    schema = StructType.fromDDL(f"{_MEMBER_SCHEMA}, {BLOCK_COLUMNS}")
    members_df = _repartition_members(archives_df)
    # Select members by size inside the tasks instead of with a filter, so that both branches reuse one shuffle.
    read_blocks = partial(
        _read_member_blocks,
        whole=whole,
        large_from=get_large_csv_threshold(archives_df.sparkSession),
    )
    small_df, large_df = (
        expand_rows(members_df, partial(read_blocks, large=large), schema)
        for large in (False, True)
    )
    blocks_df = small_df.union(
        large_df.repartition(*ARCHIVE_COLUMNS, "member_no", "first_index")
    )
    return blocks_df.drop("size_bytes").withColumn(
        "dataset", F.explode_outer(match_datasets("member"))
    )


def read_member_digests(archives_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each dataset member's decompressed bytes, skipping corrupt members."""
    members_df = _repartition_members(archives_df).where(F.isnotnull("member_no"))
    return expand_rows(
        members_df, _hash_member, StructType.fromDDL(f"{_MEMBER_SCHEMA}, digest binary")
    )


def _read_zip_directories(archives_df: DataFrame, with_content: bool) -> DataFrame:
    projected_df = with_archive_path(archives_df).select(
        *ARCHIVE_COLUMNS, *{"content", "uri"}.intersection(archives_df.columns)
    )
    if "uri" in archives_df.columns:
        projected_df = projected_df.repartition(
            get_task_count(archives_df.sparkSession), "uri"
        )
    schema = StructType.fromDDL(f"{_MEMBER_SCHEMA}, {_ENTRY_SCHEMA}")
    return expand_rows(
        projected_df, partial(_read_directory_rows, with_content=with_content), schema
    )


def _repartition_members(archives_df: DataFrame) -> DataFrame:
    return _read_zip_directories(archives_df, with_content=True).repartition(
        estimate_task_count(archives_df), *ARCHIVE_COLUMNS, "member_no"
    )


def _read_directory_rows(archive: dict, with_content: bool) -> Iterator[dict]:
    """Yield one row for the archive and one per entry. If ``with_content``, skip entries that match no dataset."""
    archive_key = {name: archive[name] for name in ARCHIVE_COLUMNS}
    content = archive.get("content")
    uri = archive.get("uri")
    entries = _list_zip_entries(content, uri)
    yield archive_key | {"fault": NOT_ZIP if entries is None else None}
    end_offsets = dict(
        pairwise(sorted({entry.header_offset for entry in entries or ()}))
    )
    for member_no, entry in enumerate(entries or ()):
        if with_content and not any(
            dataset.claims_name(entry.filename) for dataset in DATASETS
        ):
            continue
        start_offset = entry.header_offset
        yield archive_key | {
            "member_no": member_no,
            "member": entry.filename,
            "size_bytes": entry.file_size,
            "method": entry.compress_type,
            "crc": entry.CRC,
            "packed_bytes": entry.compress_size,
            "offset": start_offset if uri else min(start_offset, 0),
            "content": (
                content[start_offset : end_offsets.get(start_offset)]
                if with_content and not uri
                else None
            ),
            "uri": uri,
        }


def _list_zip_entries(
    content: bytes | None, uri: str | None
) -> list[zipfile.ZipInfo] | None:
    with open_file(content, uri) as stream:
        try:
            entries = zipfile.ZipFile(stream).infolist()
        except _CORRUPTION_ERRORS:
            return None
    sizes = (
        abs(size)
        for entry in entries
        for size in (entry.file_size, entry.compress_size, entry.header_offset)
    )
    return entries if max(sizes, default=0) < 2**63 else None


@contextmanager
def _open_member(member: dict) -> Iterator[BinaryIO]:
    entry = zipfile.ZipInfo(member["member"])
    entry.compress_type, entry.CRC = member["method"], member["crc"]
    entry.compress_size, entry.file_size = member["packed_bytes"], member["size_bytes"]
    with open_file(member["content"], member["uri"]) as stream:
        try:
            stream.seek(max(member["offset"], 0))
            signature, name_length, extra_length = struct.unpack(
                _LOCAL_HEADER, stream.read(_LOCAL_HEADER_BYTES)
            )
            if signature != b"PK\x03\x04" or member["offset"] < 0:
                raise Unreadable(DAMAGED)
            stream.seek(name_length + extra_length, io.SEEK_CUR)
            yield io.BufferedReader(
                zipfile.ZipExtFile(stream, "r", entry), _DECOMPRESSION_BUFFER_BYTES
            )
        except _CORRUPTION_ERRORS as error:
            raise Unreadable(DAMAGED) from error


def _read_member_blocks(
    member: dict, whole: bool, large: bool, large_from: int
) -> Iterator[dict]:
    def read_blocks() -> Iterator[dict]:
        with _open_member(member) as stream:
            for block in parse_blocks(stream):
                if block["fault"]:
                    raise Unreadable(block["fault"])
                yield block

    if member["member_no"] is None:
        yield from () if large else [member]
    elif large == (member["size_bytes"] > large_from):
        blocks = (
            read_blocks_all_or_nothing(read_blocks, large)
            if whole
            else read_blocks_until_error(read_blocks)
        )
        yield from (member | block for block in blocks)


def _hash_member(member: dict) -> list[dict]:
    try:
        with _open_member(member) as stream:
            return [member | {"digest": hashlib.file_digest(stream, "sha256").digest()}]
    except Unreadable:
        return []
