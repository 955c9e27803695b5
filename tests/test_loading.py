"""Test the side effects of loads: output tables, failure handling and recovery."""

import zipfile

import pytest

from openslip.analytics.engagement import EngagementMetrics
from openslip.datasets import OPENS, RECEIPTS
from openslip.errors import DeliveryError, SettingsError
from openslip.loading import inspection
from openslip.loading.archive_load import load_archives, load_from_location
from openslip.loading.delivery import REJECTED_ARCHIVES_TABLE, validate_archives
from openslip.plans import engagement, scans
from openslip.sinks.files import export_archives
from openslip.sinks.namespace import Namespace
from openslip.sinks.upkeep import find_unused_folders
from openslip.sources.archives import read_archives
from openslip.sources.files import read_files
from openslip.sources.tables import read_table
from tests.support import answers_by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import EDGE_CASE_RECEIPTS_CSV, SMALL_DELIVERY, zipped

SMALL_DELIVERY_RESULTS = [
    ("avg_opens_all", "avg_opens", 1.0),
    ("avg_opens_opened", "avg_opens", 1.4),
    ("amount_opened", "trans_amt_avg", 34.0),
    ("amount_opened", "trans_amt_median", 20.0),
    ("amount_unopened", "trans_amt_avg", 120.0),
    ("amount_unopened", "trans_amt_median", 120.0),
    ("opens_by_brand", "10", 3.0),
    ("opens_by_brand", "20", 2.0),
    ("opens_by_brand", "30", 1.0),
    ("opens_by_domain", "a.example", 4.0),
    ("opens_by_domain", "b.example", 1.0),
    ("opens_by_domain", None, 1.0),
]
SMALL_DELIVERY_ROW_COUNTS = {
    "open_events": 7,
    "open_events_historical": 1,
    "receipt_events": 6,
    "receipt_events_historical": 1,
}
DELIVERY_WITHOUT_DUPLICATES = {
    "receipt_events.csv": "id,date\nr1,2022-01-01\n",
    "open_events.csv": "id\n",
}


def make_archives_df(spark, *deliveries):
    return spark.createDataFrame(
        list(enumerate(map(zipped, deliveries))), "archive_id long, content binary"
    )


def test_rankings_are_sorted_by_open_count_descending(spark, odd_dir):
    metrics = EngagementMetrics(
        read_table(spark, odd_dir, "receipt_events"),
        read_table(spark, odd_dir, "open_events"),
    )
    for ranking in (metrics.opens_by_brand(), metrics.opens_by_domain()):
        counts = [count for _, count in collect_rows(ranking)]
        assert counts == sorted(counts, reverse=True)


def test_report_reads_configured_tables(spark, configure, namespace, empty_dir):
    load_archives(make_archives_df(spark, SMALL_DELIVERY), namespace)
    tables = {"receipts": RECEIPTS.name, "opens": OPENS.name}
    configure(
        {
            f"spark.openslip.report.{role}": f"{namespace.name}.{name}"
            for role, name in tables.items()
        }
    )
    assert_same_rows(
        engagement.engagement_report(spark, empty_dir), SMALL_DELIVERY_RESULTS
    )


def test_loads_arbitrary_extra_columns_with_inferred_types(spark, namespace):
    invalid = {"receipt_events.csv": "id,lost\n1,2\n"}
    load_archives(
        make_archives_df(
            spark,
            DELIVERY_WITHOUT_DUPLICATES
            | {"receipt_events.csv": EDGE_CASE_RECEIPTS_CSV},
            invalid,
        ),
        namespace,
    )
    (row,) = (
        namespace.table(RECEIPTS.name)
        .where("id = 'r1'")
        .drop(*RECEIPTS.columns)
        .toArrow()
        .to_pylist()
    )
    assert row == {
        "index": 0,
        "archive_id": 0,
        "archive_path": None,
        "member_no": 0,
        "unnamed": "u",
        "Memo": "x",
        "memo_2": 'two\r\nlines, "quoted"',
        "index_2": 1,
        "a.b `c`": "back\\slash",
        "flag": True,
        "big": 2.0**63,
        "rate": 1.0,
    }


def test_rejected_archives_are_recorded_with_reasons(spark, odd_dir, namespace):
    validate_archives(read_table(spark, odd_dir, "event_archives"), namespace)
    assert (
        namespace.table(REJECTED_ARCHIVES_TABLE).where("archive_id = 2").first().path
        == "drop/3.zip"
    )
    assert_same_rows(
        namespace.table(REJECTED_ARCHIVES_TABLE).select(
            "archive_id", "status", "detail"
        ),
        [
            (2, "not_zip", None),
            (3, "not_zip", None),
            (4, "missing_dataset", None),
            (5, "missing_dataset", "receipt_events.csv: unclosed_quote"),
            (6, "bad_member", "open_events.csv: damaged"),
            (7, "bad_member", "open_events.csv: invalid_utf8"),
            (8, "bad_member", "open_events.csv: no_header"),
            (9, "bad_member", "open_events.csv: unclosed_quote"),
            (10, "bad_member", "open_events.csv: surplus_fields"),
            (11, "bad_date", "open_events.csv: 2021-02-29"),
        ],
    )


def test_existing_tables_are_preserved_when_all_archives_are_rejected(spark, namespace):
    namespace.replace(RECEIPTS.name, spark.range(3))
    with pytest.raises(DeliveryError, match="nothing was replaced"):
        load_archives(
            make_archives_df(
                spark, DELIVERY_WITHOUT_DUPLICATES | {"open_events.csv": "date\njunk\n"}
            ),
            namespace,
        )
    assert namespace.table(RECEIPTS.name).count() == 3
    assert namespace.table(REJECTED_ARCHIVES_TABLE).count() == 1


def test_scan_fails_when_dataset_has_no_archive_member(spark, namespace):
    with pytest.raises(DeliveryError, match="open_events"):
        inspection.scan_records(
            make_archives_df(
                spark, {"receipt_events.csv": "", "open_events.CSV": "id\n"}
            ),
            namespace,
        )
    assert_same_rows(
        namespace.table(inspection.UNREADABLE_MEMBERS_TABLE),
        [(0, 0, "receipt_events.csv", "no_header")],
    )


def test_every_file_in_directory_is_loaded_or_rejected(spark, namespace, tmp_path):
    (tmp_path / "_late").mkdir()
    for name in ("1.zip", "_2.zip", "_late/4.zip", ".5.zip"):
        (tmp_path / name).write_bytes(
            zipped({"receipt_events.csv": f"id\n{name}\n", "open_events.csv": "id\n"})
        )
    (tmp_path / "3.zip").touch()
    load_from_location(spark, str(tmp_path), namespace)
    assert_same_rows(
        namespace.table(RECEIPTS.name).select("archive_id"), [(1,), (2,), (4,), (5,)]
    )
    assert_same_rows(
        namespace.table(REJECTED_ARCHIVES_TABLE), [(3, "not_zip", None, "3.zip")]
    )
    assert_same_rows(
        read_files(spark, f"{tmp_path}/_*").select("path"),
        [("_2.zip",), ("_late/4.zip",)],
    )


def test_corrupt_archives_get_same_status_across_sources_but_missing_file_raises(
    spark, namespace, tmp_path
):
    members = {
        "receipt_events.csv": "id\n" + "\n".join(map(str, range(500))),
        "open_events.csv": "id\n",
    }
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    # These archives are corrupted on purpose.
    corrupted = [
        (n, (zip_bytes := zipped(members, n))[:70] + b"\xff" * 9 + zip_bytes[79:])
        for n in methods
    ]
    for method, content in corrupted:
        (tmp_path / f"{method}.zip").write_bytes(content)
    files_df = read_archives(spark, str(tmp_path))
    for archives in (
        files_df,
        spark.createDataFrame(corrupted, "archive_id long, content binary"),
    ):
        assert_same_rows(
            validate_archives(archives, namespace).select("status"),
            [("bad_member",)] * 4,
        )
    with pytest.raises(Exception, match="cannot be read"):
        validate_archives(
            files_df.selectExpr("archive_id", "size_bytes", "uri || '.gone' AS uri"),
            namespace,
        )


def test_loads_support_thousands_of_columns(spark, namespace):
    columns = [f"c{i}" for i in range(4100)]
    wide = DELIVERY_WITHOUT_DUPLICATES | {
        "open_events.csv": f"id,{','.join(columns)}\nwide{',7' * len(columns)}\n"
    }
    load_archives(make_archives_df(spark, SMALL_DELIVERY, wide), namespace)
    assert collect_rows(
        namespace.table(OPENS.name).where("c0 = 7").select("id", "c4099")
    ) == [("wide", 7)]
    profiles = inspection.store_typed_datasets(make_archives_df(spark, wide), namespace)
    assert profiles.where("data_type = 'bigint' AND value_sum = 7").count() == len(
        columns
    )


def test_table_is_readable_after_every_swap_statement(spark, namespace, monkeypatch):
    namespace.replace("numbers", spark.range(1))
    original_sql, observed_rows = spark.sql, set()

    def run_and_read(statement: str):
        result = original_sql(statement)
        observed_rows.add(tuple(namespace.table("numbers").first().asDict().items()))
        return result

    monkeypatch.setattr(spark, "sql", run_and_read)
    for name in ("second", "third"):
        namespace.replace("numbers", spark.range(1).toDF(name))
    assert observed_rows == {(("id", 0),), (("second", 0),), (("third", 0),)}
    assert len(namespace.names()) == 3


def test_results_are_written_to_configured_namespace(
    spark, configure, namespace, odd_dir
):
    configure({"spark.openslip.namespace": namespace.name})
    for _ in range(2):
        assert (
            engagement.enriched_opens(spark, odd_dir).count()
            == namespace.table("enriched_opens").count()
            > 0
        )


def test_files_too_large_for_memory_are_read_in_place(
    spark, odd_dir, namespace, configure, tmp_path
):
    configure({"spark.openslip.largeCsvBytes": 0})
    assert_same_rows(
        scans.scan_csv_folder(spark, odd_dir), answers_by_hand.scan_csv_folder(odd_dir)
    )
    archive_dir = str(tmp_path / "drop zone 100%")
    export_archives(read_table(spark, odd_dir, "event_archives"), archive_dir)
    archives = read_archives(spark, archive_dir)
    assert "content" not in archives.columns
    assert_same_rows(
        inspection.scan_records(archives, namespace),
        answers_by_hand.scan_zip_csv(odd_dir),
    )


def test_malformed_csv_records_are_quarantined_with_source_path(
    spark, namespace, tmp_path
):
    csv_dir = tmp_path / "receipt_events.csv"
    csv_dir.mkdir()
    (csv_dir / "open_events_1.csv").write_text('id,date\na,1,surplus\nb,2\nc,"cut')
    (csv_dir / "open_events_2.csv").write_bytes(b"id\n\xff\n")
    records = inspection.scan_folder(str(csv_dir), ["id"], namespace)
    assert_same_rows(
        records.select("dataset", "file_id", "index", "id"),
        [("open_events", 1, 1, "b")],
    )
    assert_same_rows(
        namespace.table(inspection.MALFORMED_RECORDS_TABLE).select(
            "path", "index", "reason", "fields"
        ),
        [
            ("open_events_1.csv", 0, "surplus_fields", '["a","1","surplus"]'),
            ("open_events_1.csv", 2, "unclosed_quote", '["c","cut"]'),
            ("open_events_2.csv", None, "invalid_utf8", None),
        ],
    )


def test_failed_write_preserves_table_and_leaves_orphan_directory(spark, tmp_path):
    namespace = Namespace(spark, "kept", str(tmp_path / "with blanks, 100%"))
    first = namespace.replace("numbers", spark.range(2))
    second = namespace.replace("numbers", first.union(first))
    with pytest.raises(Exception, match="made-up failure"):
        namespace.replace(
            "numbers", spark.range(9).where("raise_error('made-up failure') IS NULL")
        )
    assert (first.count(), namespace.table("numbers").count()) == (2, 4)

    def extract_version(path: str) -> str:
        return next(part for part in path.split("/") if part.startswith("version_"))

    unused = set(map(extract_version, find_unused_folders(namespace)))
    assert len(unused) == 2
    assert (
        extract_version(first.inputFiles()[0]) in unused
        and extract_version(second.inputFiles()[0]) not in unused
    )


def test_namespace_name_rejects_sql_injection(spark):
    with pytest.raises(SettingsError):
        Namespace(spark, "a`; DROP TABLE b")
