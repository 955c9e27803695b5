"""Pure-Python reference for parsing, validating and loading deliveries, one character and one record at a time."""

import io
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from tests.support.made_up import read_rows
from tests.support.text_by_hand import (
    first_address,
    parse_loaded_amount,
    parse_date_with_status,
)

DATASETS = ("receipt_events", "open_events")
_NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A"}


def match_datasets(path: str) -> list[str]:
    return [name for name in DATASETS if name in path and ".csv" in path]


def split_csv(text: str) -> list[list[str] | None]:
    """Parse CSV text into rows, with None for each line whose quote is never properly closed."""
    text = text.removeprefix("\ufeff")
    rows = []
    pos = 0
    while pos < len(text):
        row, end = _read_row(text, pos)
        rows += [] if text.startswith(("\n", "\r\n"), pos) else [row]
        pos = end if row else (text + "\n").index("\n", pos) + 1
    return rows


def _read_row(text: str, pos: int) -> tuple[list[str] | None, int]:
    row = []
    field = ""
    in_quotes = False
    field_start = pos
    while pos < len(text):
        token = text[
            pos : pos + 1 + text.startswith('""' if in_quotes else "\r\n", pos)
        ]
        if token == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and token in ("\n", "\r\n"):
            return [*row, field], pos + len(token)
        elif not in_quotes and token == ",":
            row = [*row, field]
            field = ""
            field_start = pos + 1
        elif not in_quotes and "\n" in field:
            return None, pos
        else:
            field += token[0]
        pos += len(token)
    return None if in_quotes else [*row, field], pos


def bind(header: list[str], fields: list[str]) -> dict[str, str | None]:
    padded = fields + [""] * len(header)
    values = {name: padded[header.index(name)] for name in header}
    return {
        name: None if value in _NULL_TOKENS else value for name, value in values.items()
    }


@dataclass
class Member:
    archive_id: int
    delivered_at: datetime
    number: int
    path: str
    size: int
    unpacked: bytes | None = None
    header: list[str] | None = None
    records: tuple[dict, ...] = ()


@cache
def archives(
    data_dir: str, table: str = "event_archives"
) -> dict[int, list[Member] | None]:
    """Map each archive ID to its members, or to None if the archive is not a valid ZIP."""
    return {row["archive_id"]: _read_members(row) for row in read_rows(data_dir, table)}


def _read_members(row: dict) -> list[Member] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(row["content"]))
    except zipfile.BadZipFile:
        return None
    members = []
    for index, entry in enumerate(archive.infolist()):
        member = Member(
            row["archive_id"],
            row["delivered_at"],
            index,
            entry.filename,
            entry.file_size,
        )
        members.append(member)
        try:
            member.unpacked = archive.read(entry)
            rows = split_csv(member.unpacked.decode())
        except (zipfile.BadZipFile, UnicodeDecodeError):
            continue
        if rows and all(rows) and all(len(fields) <= len(rows[0]) for fields in rows):
            member.header, member.records = rows[0], tuple(
                bind(rows[0], fields) for fields in rows[1:]
            )
    return members


def read_all_members(data_dir: str) -> list[Member]:
    return [
        member for members in archives(data_dir).values() for member in members or ()
    ]


def get_readable_members(data_dir: str, dataset: str) -> list[Member]:
    return [
        member
        for member in read_all_members(data_dir)
        if member.header and dataset in match_datasets(member.path)
    ]


def verdict(members: list[Member] | None) -> tuple[str, int | None, int | None]:
    if members is None:
        return "not_zip", None, None
    by_dataset = [
        [member for member in members if dataset in match_datasets(member.path)]
        for dataset in DATASETS
    ]
    if not all(by_dataset):
        return "missing_dataset", None, None
    if any(member.header is None for group in by_dataset for member in group):
        return "bad_member", None, None
    records = [
        [record for member in group for record in member.records]
        for group in by_dataset
    ]
    has_bad_date = any(
        parse_date_with_status(record.get("date"))[1] == "bad"
        for group in records
        for record in group
    )
    return "bad_date" if has_bad_date else "ok", len(records[0]), len(records[1])


@cache
def loaded(data_dir: str, dataset: str, without: frozenset = frozenset()) -> list[dict]:
    """Return a dataset's cleaned records from valid archives not in ``without``, with ``row_num`` and ``superseded``."""
    by_id = defaultdict(list)
    for archive_id, members in sorted(archives(data_dir).items()):
        for member in (
            members if verdict(members)[0] == "ok" and archive_id not in without else ()
        ):
            for index, record in enumerate(
                member.records if dataset in match_datasets(member.path) else ()
            ):
                row = {name: record.get(name) for name in ("id", "headers", "memo")}
                row |= {"delivered_at": member.delivered_at}
                row |= {
                    "archive_id": archive_id,
                    "index": index,
                    "date": parse_date_with_status(record.get("date"))[0],
                }
                if dataset == "open_events":
                    row["receipt_id"] = record.get("receipt_id")
                else:
                    row["brand_id"] = record.get("brand_id")
                    row["trans_amt"] = parse_loaded_amount(record.get("trans_amt"))
                    row["email_address"] = first_address(record.get("email_address"))
                by_id[row["id"]].append(row)
    return [
        row | {"row_num": row_num, "superseded": len(rows) - 1}
        for rows in by_id.values()
        for row_num, row in enumerate(
            sorted(rows, key=lambda row: row["date"] or datetime.min, reverse=True)
        )
    ]


@cache
def loose_records(data_dir: str) -> list[tuple[str, dict, dict]]:
    """Return (dataset, file row with the record's ``index``, fields) for each well-formed standalone CSV record."""
    records = []
    for file in read_rows(data_dir, "csv_files"):
        rows = split_csv(file["body"])
        for index, fields in enumerate(rows[1:]):
            if rows[0] and fields and len(fields) <= len(rows[0]):
                records += [
                    (name, file | {"index": index}, bind(rows[0], fields))
                    for name in match_datasets(file["path"])
                ]
    return records
