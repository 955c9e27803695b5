"""Synthetic test data. All names, addresses and corrupt files here are fictitious."""

import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from openslip.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A delivery small enough to compute every expected result by hand.
SMALL_DELIVERY = {
    "receipt_events_1.csv": (
        "id,date,brand_id,trans_amt,email_address\n"
        "r1,2021-03-01 09:00:00,10,$10.00,ann@a.example\n"
        "r2,2021-03-01 10:00:00,10,$20.00,Bob Ray <bob@b.example>\n"
        "r3,2021-03-02 09:00:00,20,USD 70.00,cy@a.example\n"
        'r4,2021-03-02 10:00:00,20,"$1,234.50",dee@c.example\n'
    ),
    "receipt_events_2.csv": (
        "date,id,brand_id,trans_amt,email_address,headers,till\n"
        '2021-03-03 09:00:00,r1,10,$12.00,ann@a.example,"{""mailer"": ""m1"", ""hops"": 2}",7\n'
        "2021-03-03 10:00:00,r5,30,-5.50,eve@c.example,,NA\n"
        "2021-03-03 11:00:00,r6,30,12,not an email,,8\n"
    ),
    "open_events_1.csv": (
        "id,receipt_id,date\n"
        "o1,r1,2021-03-04 08:00:00\no2,r1,2021-03-04 09:00:00\no3,r2,2021-03-04 10:00:00\no4,r3,2021-03-04 11:00:00\n"
    ),
    "open_events_2.csv": (
        "id,receipt_id,date\n"
        "o1,r1,2021-03-05 08:00:00\no5,r3,2021-03-05 09:00:00\no6,r6,2021-03-05 10:00:00\no7,r9,2021-03-05 11:00:00\n"
    ),
}

EDGE_CASE_RECEIPTS_CSV = (
    '\ufeff\r\n"id",memo,date,Memo,id,index,a.b `c`,,trans_amt,email_address,flag,big,rate\r\n'
    'r1,"two\r\nlines, ""quoted""",3/3/2021 9:00,x,other,1,back\\slash,u,'
    "1.5, Zoë <Z@é.example>,TRUE,9223372036854775807,1\r\n"
    "\r\n"
    'NA,"NA",,n/a,,2, ,,2.5,"a@x.example, b@y.example",false,9223372036854775808,-.5e3\r\n'
    ",none,2024-03-10 02:30:00\r\n"
    '""\r\n'
    "r7"
)

ADDRESSES = (
    None,
    "",
    "no address",
    "ann@mail.example",
    " ANN@Mail.Example ",
    "Ann <ann@mail.example>",
    '"Ray, Bob" < bob@mail.example >',
    '"a@b" <cy@post.example>',
    '"a>b" <cy@post.example>',
    "Émile <Émile@post.example>",
    "Dee\r\n <dee@post.example>",
    "team: eve@mail.example, fay@post.example;",
    "withheld:;",
    "Gus <@relay.example:gus@mail.example>",
    "write to hal@mail.example (Hal) today",
    "<ivy@mail.example",
    "jo@",
)
AMOUNTS = (
    None,
    "",
    "free",
    "12",
    ".50",
    "$12.30",
    "-5.50",
    "($5.50)",
    "$1,234.50",
    "12,30 EUR",
    "USD 0.00",
    "１.２",
)
HEADERS = (
    None,
    "",
    "{}",
    "[1]",
    '{"user-agent": "Cut',
    '{"user-agent": ""}',
    '{"user-agent": null, "dnt": 1}',
    '{"user-agent": "/1.0"}',
    '{"user-agent":"Alpha/1.0","accept":"x"}',
    '{"user-agent": "Alpha/2.0", "User-Agent": "Beta"}',
    '{"mailer": "Post 1", "hops": 2, "template": "plain", "resent": false}',
    '{"template": "plain", "Mailer": "Post 2", "Template": 7}',
    json.dumps(
        {
            "USER-AGENT": 'Gé"ma/3',
            "hops": "2",
            "auth": {"user-agent": "Inner"},
            "via": [],
            "ok": True,
        }
    ),
)

# Noon, a New York DST gap, a New York DST overlap, the last microsecond of a year, and a pre-epoch time.
_BASE_TIMESTAMPS = (
    datetime(2023, 2, 6, 12),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 45),
)
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0.5, 1, 24, 72, 168, 720)]
_JITTER_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]


def zipped(
    members: dict[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from the given files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, body in members.items():
            archive.writestr(name, body)
    return buffer.getvalue()


def make_edge_case_archives() -> list[bytes]:
    """Build archives covering every validation failure, plus valid edge cases."""

    def make_bad_archive(
        opens: str | bytes, method: int = zipfile.ZIP_DEFLATED
    ) -> bytes:
        return zipped(
            {
                "receipt_events.csv": "id,date,lost\nr8,2030-01-01,1\n",
                "open_events.csv": opens,
            },
            method,
        )

    many_versions = "id,date\n" + "".join(
        f"{'probe' if n % 3 else ''},2021-03-0{n % 4 + 1}\n" for n in range(2300)
    )
    valid_edge_cases = {
        "données/": "",
        "notes.txt": b"\xff not text",
        "open_events.CSV": 'id\n"unclosed',
        "données/receipt_events.csv": EDGE_CASE_RECEIPTS_CSV,
        "old_open_events.csv.bak": SMALL_DELIVERY["open_events_1.csv"],
        "receipt_events/open_events_3.csv": "id,receipt_id,date\nboth,r2,3/5/2021\n",
        "open_events_empty.csv": "id,date,unused",
        "open_events_probe.csv": many_versions,
    }
    return [
        zipped(SMALL_DELIVERY),
        zipped(valid_edge_cases),
        zipped(SMALL_DELIVERY, zipfile.ZIP_BZIP2),
        zipped(SMALL_DELIVERY)[:-30],
        b"<html>Try again later</html>",
        zipped({}),
        zipped({"receipt_events.csv": 'id\n"cut off'}),
        make_bad_archive("id,date\nintact,2021-01-01\n", zipfile.ZIP_STORED).replace(
            b"intact", b"broken"
        ),
        make_bad_archive(b"id,date\n\xe9,2021-01-01\n"),
        make_bad_archive("\n\n"),
        make_bad_archive('id,date\no9,2021-01-01\no8,"cut off'),
        make_bad_archive("id,date\no9,2021-01-01,surplus\no8,junk\n"),
        make_bad_archive("id,date\no9,2021-02-29\n"),
    ]


def make_edge_case_csv_files() -> dict[str, str]:
    """Return standalone CSV files by path, with malformed records, bad dates and reformatted duplicate opens."""
    return {
        "feed/receipt_events_1.csv": EDGE_CASE_RECEIPTS_CSV,
        "../_feed: é/open_events_1.csv": SMALL_DELIVERY["open_events_1.csv"],
        "open_events_2.csv.bak": (
            "date,id,receipt_id\n2021-03-04T09:00+01:00,o1,r1\n3/4/2021 8:00,o1,r2\n,o1,r1\nNA,,\n"
        ),
        "open_events_3.csv": 'id,receipt_id,date\no1,r1,\no2,r1,junk\no3,r1,2021-03-01,surplus\n,,\no4,"cut\noff',
        "open_events_4.csv": "",
        "open_events_5.csv": "id,receipt_id,date\n",
        "open_events_6.CSV": "id,date\nskipped,2021-03-01\n",
        "receipt_events/open_events.csv": "id,date\nboth,2021-03-04 08:00:00.000001\nboth,2021-03-04 07:59:59.999999\n",
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for the event tables, skewed toward one receipt, one recipient and one group of duplicates."""
    rng = random.Random(seed)

    def random_timestamp(start: datetime | None) -> datetime | None:
        if start is None or rng.random() < 0.08:
            return rng.choice([None, _BASE_TIMESTAMPS[0]])
        return start + rng.choice(_TIME_OFFSETS) + rng.choice(_JITTER_OFFSETS)

    def random_address() -> str | None:
        return rng.choice(
            [
                "none@mail.example",
                rng.choice(ADDRESSES),
                f"p{rng.randrange(60)}@post.example",
            ]
        )

    def format_raw_date(time: datetime | None) -> str | None:
        if time is None or rng.random() < 0.05:
            return rng.choice([None, "", " ", "junk", "2023-02-29", "27/01/2024 19:45"])
        local = time + timedelta(hours=5, minutes=30)
        variants = [
            f" {time} ",
            f"{time.isoformat()}Z",
            f"{local.isoformat()}+05:30",
            f"{local:%a, %d %b %Y %X} +0530",
        ]
        return rng.choice(
            [*variants, f"{time.month}/{time.day}/{time.year} {time.hour}:{time:%M}"]
        )

    brands = (None, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8)
    amounts = (None, 0.0, 5.5, 5.5, 12.3, 12.301, 99.99, 1e7)
    receipts = []
    for key in [None, *range(1, 300)]:
        time = random_timestamp(rng.choice(_BASE_TIMESTAMPS))
        receipts.append(
            (
                key,
                time,
                rng.choice(brands),
                rng.choice(amounts),
                random_address(),
                rng.choice(HEADERS),
                0,
            )
        )
    receipts += [
        (300 + n, None, 1, None, f"x@{typo}.example", None, 0)
        for n, typo in enumerate(["mial", "pst", "z"])
    ]
    sent_at = {receipt[0]: receipt[1] for receipt in receipts}

    def random_receipt_id() -> int | None:
        return rng.choice(
            [1, rng.randrange(200), rng.randrange(200), rng.choice([None, 998, 999, 5])]
        )

    opens = [
        (
            key,
            receipt_id := random_receipt_id(),
            random_timestamp(sent_at.get(receipt_id)),
            rng.choice(HEADERS),
            0,
        )
        for key in [None, *range(1, 500)]
    ]
    opens.append((500, 2, datetime(2022, 6, 1), None, 0))
    opened_at = {event[0]: event[2] for event in opens}

    def make_origin(index: int) -> tuple[str, int]:
        return ("a.csv", "B.csv", "é.csv")[index % 3], index // 3

    def random_raw_id(max_existing_id: int) -> int | None:
        return rng.choice(
            [
                None,
                1,
                *(
                    rng.randrange(max_existing_id - 60, max_existing_id + 30)
                    for _ in range(4)
                ),
            ]
        )

    raw_receipts = []
    for index in range(300):
        key = random_raw_id(300)
        values = (
            rng.choice(brands),
            rng.choice(AMOUNTS),
            random_address(),
            rng.choice(HEADERS),
        )
        raw_receipts.append(
            (
                key,
                format_raw_date(
                    random_timestamp(sent_at.get(key, _BASE_TIMESTAMPS[1]))
                ),
                *values,
                *make_origin(index),
            )
        )
    raw_opens = [(500, 2, "2022-06-02", None, "moved.csv", 0)]
    for index in range(400):
        key, receipt_id = random_raw_id(500), rng.choice(
            [random_receipt_id(), random_raw_id(300)]
        )
        raw_opens.append(
            (
                key,
                receipt_id,
                format_raw_date(
                    random_timestamp(opened_at.get(key, _BASE_TIMESTAMPS[1]))
                ),
                None,
                *make_origin(index),
            )
        )

    delivered_at = datetime(2021, 3, 5, 8)
    return {
        "receipt_events": receipts,
        "open_events": opens,
        "raw_receipts": raw_receipts
        + raw_receipts[:20]
        + [(7, "2023-05-01", 1, "1.00", None, None, "c.csv", 0)] * 150,
        "raw_opens": raw_opens
        + raw_opens[:20]
        + [(None, 1, None, None, "c.csv", 0)] * 200,
        "event_archives": [
            (n - 1, f"drop/{n}.zip", delivered_at - timedelta(days=n % 3), content)
            for n, content in enumerate(make_edge_case_archives())
        ],
        "csv_files": [
            (n - 1, path, delivered_at, body)
            for n, (path, body) in enumerate(make_edge_case_csv_files().items())
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``output_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [
                (column.split()[0], _ARROW_TYPES[column.split()[1]])
                for column in columns.split(",")
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
