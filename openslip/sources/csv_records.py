"""Detect record boundaries in CSV files.

Lines end with LF or CRLF; a bare CR is treated as data. A quoted field may span multiple lines, provided that its
closing quote also ends the field. Otherwise the opening quote is considered unclosed: only that line is malformed,
and parsing resumes on the next line.
"""

import codecs
import csv
import re
import sys
from collections.abc import Iterator, Sequence
from typing import BinaryIO

_IN_QUOTES = rb'[^"]*+(?:""[^"]*+)*+'
_FIELD = rb'(?:"%b"|(?!"))[^,]*+' % _IN_QUOTES
_WHOLE_FIELDS = re.compile(rb"%b(?:,%b)*+\Z" % (_FIELD, _FIELD))
_UP_TO_CLOSING_QUOTE = re.compile(_IN_QUOTES + b'"')

# Maximum bytes to buffer while looking for a closing quote. A longer field is scanned for its length and then re-read.
_HELD_BYTES = 16 * 1024**2
# Placeholder for CR, which Python's CSV parser treats as a line ending. This surrogate cannot occur in valid UTF-8.
_CARRIAGE_RETURN = "\ud800"


def iter_raw_records(stream: BinaryIO) -> Iterator[tuple[str, bool]]:
    """Yield ``(text, quotes_closed)`` for each record in a seekable UTF-8 stream, without the trailing line ending."""
    line = stream.readline().removeprefix(codecs.BOM_UTF8)
    failed_scan_end = 0
    while line:
        if b'"' not in line or _WHOLE_FIELDS.match(line):
            if text := _strip_line_ending(line):
                yield text.decode(), True
        elif (position := stream.tell()) >= failed_scan_end and (
            continuation := _read_record_continuation(stream)
        ):
            yield _strip_line_ending(line + continuation).decode(), True
        else:
            yield _strip_line_ending(line).decode(), False
            # Avoid rescanning: a quote opened on any of the lines just scanned would fail at the same point.
            failed_scan_end = max(failed_scan_end, stream.tell())
            stream.seek(position)
        line = stream.readline()


def split_fields(raw_records: Sequence[str]) -> list[list[str]]:
    """Split each raw record into its fields."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(text.replace("\r", _CARRIAGE_RETURN) for text in raw_records)
    return [
        (
            [field.replace(_CARRIAGE_RETURN, "\r") for field in fields]
            if "\r" in text
            else fields
        )
        for text, fields in zip(raw_records, reader, strict=True)
    ]


def _read_record_continuation(stream: BinaryIO) -> bytes | None:
    """Read from inside a quoted field to the end of the record. Return None if it is not properly terminated."""
    start_offset = stream.tell()
    buffered_lines = []
    bytes_read = 0
    while line := stream.readline():
        bytes_read += len(line)
        if bytes_read <= _HELD_BYTES:
            buffered_lines.append(line)
        if quote_match := _UP_TO_CLOSING_QUOTE.match(line):
            remainder = _strip_line_ending(line[quote_match.end() :])
            if remainder[:1] not in (b"", b","):
                return None
            if _WHOLE_FIELDS.match(remainder):
                if bytes_read <= _HELD_BYTES:
                    return b"".join(buffered_lines)
                stream.seek(start_offset)
                return stream.read(bytes_read)
    return None


def _strip_line_ending(line: bytes) -> bytes:
    return line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n")
