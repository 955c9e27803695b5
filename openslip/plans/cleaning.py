"""Column-level cleaning jobs that return one output row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.analytics import recipients
from openslip.analytics.engagement import with_email_domain
from openslip.datasets import FILE_LINEAGE_COLUMNS, RECEIPTS
from openslip.functions.amounts import signed_amount
from openslip.loading.cleaning import validate_dates
from openslip.models.date_formats import parse_dates_by_file
from openslip.operators.frames import union_with_label
from openslip.plans.sql_fragments import (
    ADDRESS,
    AMOUNT,
    EMAIL_DOMAIN,
    OPENS_WITH_DATE_STATUS,
    RECEIPTS_WITH_DATE_STATUS,
    RECIPIENT,
    SIGNED_AMOUNT,
)
from openslip.sinks.namespace import Namespace
from openslip.sources.tables import read_raw_datasets, read_table


def _load_raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    datasets = read_raw_datasets(spark, data_dir).items()
    return union_with_label(
        "dataset",
        {
            dataset.name: df.select(*FILE_LINEAGE_COLUMNS, "date")
            for dataset, df in datasets
        },
    )


def clean_timestamp(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each raw date as a UTC timestamp with a status of ``ok``, ``missing`` or ``bad``.

    Supports ISO, month-first and email header formats. Null and blank values are ``missing``; unparseable
    text and nonexistent dates or times are ``bad``. In strict mode, a bad date fails the job.
    """
    validated_df = validate_dates(_load_raw_dates(spark, data_dir), strict)
    return validated_df.selectExpr(
        "dataset", *FILE_LINEAGE_COLUMNS, "parsed_date AS date", "date_status AS status"
    )


CLEAN_TIMESTAMP_SQL = f"""
    SELECT 'receipt_events' AS dataset, source_file, index, date, status FROM {RECEIPTS_WITH_DATE_STATUS}
    UNION ALL SELECT 'open_events', source_file, index, date, status FROM {OPENS_WITH_DATE_STATUS}"""


def guess_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's date format from its values and parse its raw dates with that format.

    Detects day-first, dot-separated, compact and epoch dates, month names and 12-hour times. ``date_format``
    holds the inferred format. Values that do not match their file's format are marked ``bad``.
    """
    return parse_dates_by_file(
        _load_raw_dates(spark, data_dir), file_keys=["dataset", "source_file"]
    )


def clean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw amount with the loader's rule, which extracts the first ``digits.digits`` match.

    The rule drops signs and digits before a thousands separator, and returns null for integers. Use
    ``parse_signed_amount`` to preserve them.
    """
    return RECEIPTS.clean_values(
        read_table(spark, data_dir, "raw_receipts").select(
            *FILE_LINEAGE_COLUMNS, "trans_amt"
        )
    )


CLEAN_AMOUNT_SQL = f"SELECT source_file, index, {AMOUNT} AS trans_amt FROM raw_receipts"


def parse_signed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw amount as an exact decimal with a status of ``ok``, ``missing`` or ``unreadable``.

    Supports signs and thousands separators. Spaces and dollar and euro markers are ignored, and parentheses
    denote a refund. Ambiguous values, such as ``12,30``, are ``unreadable``.
    """
    status = (
        F.when(F.isnull("trans_amt"), "missing")
        .when(F.isnull("amount"), "unreadable")
        .otherwise("ok")
    )
    return (
        read_table(spark, data_dir, "raw_receipts")
        .withColumn("amount", signed_amount("trans_amt"))
        .select(*FILE_LINEAGE_COLUMNS, "amount", status.alias("status"))
    )


PARSE_SIGNED_AMOUNT_SQL = f"""
    SELECT source_file, index, {SIGNED_AMOUNT} AS amount,
           CASE WHEN trans_amt IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unreadable' ELSE 'ok' END AS status
    FROM raw_receipts"""


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first RFC 822 address from each raw value, including the display name and angle brackets.

    This does not validate the whole value: it returns the leftmost greedy match, with its surrounding
    whitespace, or null if there is no match.
    """
    return RECEIPTS.clean_values(
        read_table(spark, data_dir, "raw_receipts").select(
            *FILE_LINEAGE_COLUMNS, "email_address"
        )
    )


CLEAN_EMAIL_SQL = (
    f"SELECT source_file, index, {ADDRESS} AS email_address FROM raw_receipts"
)


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the receipts with an added ``email_domain`` column and return each receipt's id and domain.

    The domain is the text between the first ``@`` and the first ``>``, with case and whitespace preserved,
    matching the grouping key of ``opens_by_domain``. Use ``address_parts`` for the normalised domain.
    """
    receipts = with_email_domain(read_table(spark, data_dir, "receipt_events"))
    return (
        Namespace.configured(spark, "domains")
        .replace("receipts_with_domain", receipts)
        .select("id", "email_domain")
    )


EMAIL_DOMAIN_SQL = f"SELECT id, {EMAIL_DOMAIN} AS email_domain FROM receipt_events"


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored address into display name, normalised recipient, local part and domain.

    The recipient is the mailbox with spaces trimmed and ASCII letters lowercased, or null if it has no ``@``.
    All jobs use these definitions of recipient and recipient domain.
    """
    return recipients.parse_addresses(read_table(spark, data_dir, "receipt_events"))


ADDRESS_PARTS_SQL = f"""
    SELECT id, nullif(CASE WHEN name LIKE '"%"' THEN name[2:-2] ELSE name END, '') AS display_name, recipient,
           regexp_replace(recipient, '@[^@]*$', '') AS local_part, regexp_extract(recipient, '[^@]*$') AS domain
    FROM (SELECT id, {RECIPIENT} AS recipient,
                 trim(regexp_extract(email_address, '^([^<]*)<[^>]*>', 1), ' ' || chr(9) || chr(10) || chr(13)) AS name
          FROM receipt_events)"""
