"""Expected results for archive and file jobs that cannot be expressed in SQL. Functions are named after the jobs."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

from tests.support import deliveries_by_hand as by_hand
from tests.support.deliveries_by_hand import DATASETS, match_datasets
from tests.support.text_by_hand import (
    extract_raw_domain,
    parse_loaded_amount,
    parse_date_with_status,
)

_FIELDS = "id receipt_id date brand_id trans_amt email_address"


def _select_fields(row: dict, names: str) -> tuple:
    return tuple(row.get(name) for name in names.split())


def _build_expected_tables(data_dir: str) -> dict[str, list[dict]]:
    tables = {}
    for dataset in DATASETS:
        rows = by_hand.loaded(data_dir, dataset)
        tables[dataset] = [
            row | {"row_num": None} for row in rows if row["row_num"] == 0
        ]
        tables[f"{dataset}_historical"] = [row for row in rows if row["row_num"] > 0]
    return tables


def _get_non_null_values(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows if row.get(name) is not None]


def validate_archives(data_dir):
    return [
        (archive_id, *by_hand.verdict(members))
        for archive_id, members in by_hand.archives(data_dir).items()
    ]


def scan_member_filter(data_dir):
    for member in by_hand.read_all_members(data_dir):
        flags = [dataset in match_datasets(member.path) for dataset in DATASETS]
        yield member.archive_id, member.number, member.path, member.size, *flags


def scan_zip_csv(data_dir):
    for dataset in DATASETS:
        for member in by_hand.get_readable_members(data_dir, dataset):
            for index, record in enumerate(member.records):
                yield dataset, member.archive_id, member.number, index, *_select_fields(
                    record, f"{_FIELDS} headers"
                )


def scan_csv_infer(data_dir):
    for dataset in DATASETS:
        members = by_hand.get_readable_members(data_dir, dataset)
        records = [record for member in members for record in member.records]
        for name in {name for member in members for name in member.header}:
            values = _get_non_null_values(records, name)
            data_type, value_sum = (
                ("string", None)
                if name == "trans_amt" or not values
                else _infer_type_and_sum(values)
            )
            yield dataset, name, data_type, len(values), len(records) - len(
                values
            ), value_sum


def _infer_type_and_sum(values: list[str]) -> tuple[str, float | None]:
    if all(
        re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "bigint", float(sum(map(int, values)))
    if all(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        for value in values
    ):
        return "double", sum(map(float, values))
    if all(value.lower() in ("true", "false") for value in values):
        return "boolean", float(sum(value.lower() == "true" for value in values))
    return "string", None


def scan_csv_folder(data_dir):
    for dataset, file, record in by_hand.loose_records(data_dir):
        yield dataset, file["file_id"], *_select_fields(record, f"{_FIELDS} memo")


def header_drift(data_dir):
    for dataset in DATASETS:
        members = by_hand.get_readable_members(data_dir, dataset)
        all_columns = {name for member in members for name in member.header}
        for header in {tuple(member.header) for member in members}:
            group = [member for member in members if tuple(member.header) == header]
            times = [member.delivered_at for member in group]
            record_count = sum(len(member.records) for member in group)
            missing_columns = ",".join(sorted(all_columns - set(header)))
            yield dataset, ",".join(header), len(group), record_count, min(times), max(
                times
            ), missing_columns


def redelivered_members(data_dir):
    originals = {}
    for member in sorted(
        by_hand.read_all_members(data_dir),
        key=lambda m: (m.delivered_at, m.archive_id, m.number),
    ):
        if member.unpacked is not None and match_datasets(member.path):
            first = originals.setdefault(member.unpacked, member)
            if first is not member:
                yield member.archive_id, member.number, member.path, member.size, first.archive_id, first.number


def load_archive(data_dir):
    columns = "id row_num index date receipt_id brand_id trans_amt email_address"
    return [
        (name, *_select_fields(row, columns))
        for name, rows in _build_expected_tables(data_dir).items()
        for row in rows
    ]


def ingest_opens(data_dir):
    return [
        _select_fields(row, "id row_num index receipt_id date headers")
        for row in by_hand.loaded(data_dir, "open_events")
    ]


def ingest_receipts(data_dir):
    columns = "id row_num index date brand_id trans_amt email_address headers"
    return [
        _select_fields(row, columns)
        for row in by_hand.loaded(data_dir, "receipt_events")
    ]


def load_from_location(data_dir):
    for source in ("path", "uri"):
        for name, rows in _build_expected_tables(data_dir).items():
            dates = _get_non_null_values(rows, "date")
            ids = set(_get_non_null_values(rows, "id"))
            yield source, name, len(rows), len(ids), min(dates, default=None), max(
                dates, default=None
            )


def load_restart(data_dir):
    rows_by_day = defaultdict(list)
    for name, rows in _build_expected_tables(data_dir).items():
        for row in rows:
            rows_by_day[name, row["date"] and row["date"].date()].append(row)
    for key, rows in rows_by_day.items():
        amounts = _get_non_null_values(rows, "trans_amt")
        yield *key, len(rows), len(set(_get_non_null_values(rows, "id"))), (
            sum(amounts) if amounts else None
        )


def load_csv_files(data_dir):
    by_id = defaultdict(list)
    for dataset, file, record in by_hand.loose_records(data_dir):
        origin = f"{file['path']}#{file['file_id']:019}", file["index"]
        date, status = parse_date_with_status(record.get("date"))
        amount = record.get("trans_amt") if dataset == "receipt_events" else None
        if status == "bad" or (
            amount is not None and parse_loaded_amount(amount) is None
        ):
            yield dataset, *origin, record.get("id"), (
                "bad_date" if status == "bad" else "bad_amount"
            )
        else:
            by_id[dataset, record.get("id")].append(
                (datetime.max - (date or datetime.min), origin)
            )
    for (dataset, key), versions in by_id.items():
        for row_num, (_, origin) in enumerate(sorted(versions)):
            yield dataset, *origin, key, "history" if row_num else "current"


def continue_loaded_namespace(data_dir):
    for name, rows in _build_expected_tables(data_dir).items():
        for row in rows:
            stage_index = sum(
                row["delivered_at"] >= datetime(2024, month, 1) for month in (5, 6)
            )
            values = _select_fields(
                row,
                "archive_id index date receipt_id brand_id trans_amt email_address memo",
            )
            yield name, row["id"], row["row_num"], ("load", "merge", "stream")[
                stage_index
            ], *values


def retract_deliveries(
    data_dir, start=datetime(2024, 6, 15), end=datetime(2024, 6, 29)
):
    retracted = frozenset(
        file.archive_id
        for file in by_hand.read_all_members(data_dir)
        if start <= file.delivered_at < end
    )
    for dataset in DATASETS:
        after = {
            row["id"]: row
            for row in by_hand.loaded(data_dir, dataset, retracted)
            if row["row_num"] == 0
        }
        for old in _build_expected_tables(data_dir)[dataset]:
            new = after.get(old["id"], {"superseded": -1})
            action = (
                "removed"
                if old["id"] not in after
                else "restored" if old["archive_id"] in retracted else "kept"
            )
            counts = old["superseded"] - new["superseded"], max(new["superseded"], 0)
            values = _select_fields(
                new, "archive_id date receipt_id brand_id trans_amt email_address"
            )
            yield dataset, old["id"], action, *counts, *values


def archive_to_report(data_dir):
    receipts, opens = (
        _build_expected_tables(data_dir)[dataset] for dataset in DATASETS
    )
    open_counts = Counter(event["receipt_id"] for event in opens)
    non_null_id_counts = Counter(
        event["receipt_id"] for event in opens if event["id"] is not None
    )
    opened = [
        receipt
        for receipt in receipts
        if receipt["id"] is not None and receipt["id"] in open_counts
    ]
    unopened = [
        r
        for r in receipts
        if not opens
        or (
            None not in open_counts
            and r["id"] is not None
            and r["id"] not in open_counts
        )
    ]
    yield "avg_opens_all", "avg_opens", sum(
        non_null_id_counts[receipt["id"]] for receipt in opened
    ) / len(receipts)
    yield "avg_opens_opened", "avg_opens", non_null_id_counts.total() / len(open_counts)
    for question, subset in {
        "amount_opened": opened,
        "amount_unopened": unopened,
    }.items():
        amounts = _get_non_null_values(subset, "trans_amt")
        yield question, "trans_amt_avg", mean(amounts) if amounts else None
        yield question, "trans_amt_median", median(amounts) if amounts else None
    rankings = Counter()
    for receipt in opened:
        rankings["opens_by_brand", receipt["brand_id"]] += open_counts[receipt["id"]]
        rankings[
            "opens_by_domain", extract_raw_domain(receipt["email_address"])
        ] += open_counts[receipt["id"]]
    yield from ((*key, float(count)) for key, count in rankings.items())


def stream_archive_load(data_dir):
    columns = (
        "id archive_id date receipt_id brand_id trans_amt email_address superseded"
    )
    return [
        (dataset, *_select_fields(row, columns))
        for dataset in DATASETS
        for row in _build_expected_tables(data_dir)[dataset]
    ]


def stream_dedup_opens(data_dir):
    opens = [
        record
        for dataset, _, record in by_hand.loose_records(data_dir)
        if dataset == "open_events"
    ]
    parsed = [(record, *parse_date_with_status(record.get("date"))) for record in opens]
    return {
        (*_select_fields(record, "id receipt_id"), date)
        for record, date, status in parsed
        if status != "bad"
    }


def stream_late_arrivals(data_dir):
    lags_by_day = defaultdict(list)
    for dataset, file, record in by_hand.loose_records(data_dir):
        if date := parse_date_with_status(record.get("date"))[0]:
            lags_by_day[dataset, date.date()].append(
                (file["delivered_at"] - date).total_seconds()
            )
    for key, lags in lags_by_day.items():
        yield *key, sum(lag <= 86400 for lag in lags), sum(
            lag > 86400 for lag in lags
        ), max(lags)
