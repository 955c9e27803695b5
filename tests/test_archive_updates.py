"""Tests that merges, retractions and date inference produce the same tables as a full load."""

import random

from openslip.datasets import DATASETS, RECEIPTS
from openslip.loading.archive_load import load_archives
from openslip.loading.archive_updates import merge_archives, retract_archives
from openslip.loading.delivery import REJECTED_ARCHIVES_TABLE
from openslip.sinks.incremental import BatchLog
from openslip.sinks.namespace import Namespace
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.crashes import crash_before

RECEIPT_FILES = [
    "id,date,till,memo\nr1,2024-01-02,1,007\nr1,2024-01-01,2,\nr2,,3,8\n",
    "id,date,till,rate\nr1,2024-01-01 12:00,4.5,true\nr3,2024-01-01,,\n,,,\n",
    "id,date,memo\nr1,2024-01-03,text\nr2,,\n,,\n",
    "id,date\nr1,junk\n",
]
# (date format, UTC offset in hours, precision in seconds)
FORMATS = [
    ("%d/%m/%Y %H:%M:%S", 0, 1),
    ("%d.%m.%Y %H.%M.%S", 0, 1),
    ("%-d.%-m.%y %-H:%M", 0, 60),
    ("%d/%m/%y %I:%M %P", 0, 60),
    ("%m-%d-%Y %H:%M", 0, 60),
    ("%-m/%-d/%Y, %-I:%M:%S %p", 0, 1),
    ("%Y/%m/%d", 0, 86_400),
    ("%Y.%m.%d %H:%M", 0, 60),
    ("%Y-%m-%d %H:%M:%S+01", 1, 1),
    ("%Y-%m-%dT%H:%M:%S.000-0330", -3.5, 1),
    ("%Y-%m-%d %H:%M:%S,000", 0, 1),
    ("%Y%m%d%H%M", 0, 60),
    ("%b %-d, %Y", 0, 86_400),
    ("%B %-d, %Y %-I:%M %p", 0, 60),
    ("%d-%^b-%y %I.%M.%S %p", 0, 1),
    ("%a %b %e %H:%M:%S %Y", 0, 1),
    ("%d/%b/%Y:%H:%M:%S +0100", 1, 1),
]


def archives(spark, *archive_ids: int):
    files = {
        n: {
            "receipt_events.csv": RECEIPT_FILES[n],
            "open_events.csv": f"id,receipt_id\no,{n}\n",
        }
        for n in archive_ids
    }
    return spark.createDataFrame(
        [(n, made_up.zipped(files[n])) for n in archive_ids],
        "archive_id long, content binary",
    )


def assert_matches_full_load(namespace: Namespace, *archive_ids: int) -> None:
    expected = Namespace.fresh(namespace.spark, "test")
    load_archives(archives(namespace.spark, *archive_ids), expected)
    for name in [
        REJECTED_ARCHIVES_TABLE,
        *(
            name
            for dataset in DATASETS
            for name in (dataset.name, dataset.history_name)
        ),
    ]:
        assert namespace.table(name).dtypes == expected.table(name).dtypes
        assert_same_rows(namespace.table(name), expected.table(name))


def test_merges_and_retractions_are_idempotent_and_recover_from_crashes(
    spark, namespace
):
    load_archives(archives(spark, 0), namespace)
    assert dict(namespace.table(RECEIPTS.name).dtypes)["memo"] == "bigint"
    merge_archives(archives(spark, 2, 3), namespace)
    with crash_before(
        BatchLog,
        "write",
        lambda log, *_: log.name.startswith("open") and log.name.endswith("archives"),
    ):
        merge_archives(archives(spark, 1), namespace)
    merge_archives(archives(spark, 0, 1, 2, 3), namespace)
    assert_matches_full_load(namespace, 0, 1, 2, 3)
    assert collect_rows(
        namespace.table(RECEIPTS.history_name).where("till = 1").select("memo")
    ) == [("007",)]

    with crash_before(
        Namespace, "show", lambda _, name, query: name == RECEIPTS.history_name
    ):
        retract_archives(archives(spark, 2), namespace)
    retract_archives(archives(spark, 2), namespace)
    files = namespace.table(RECEIPTS.name).inputFiles()
    retract_archives(archives(spark, 2), namespace)
    assert namespace.table(RECEIPTS.name).inputFiles() == files
    assert_matches_full_load(namespace, 0, 1, 3)
