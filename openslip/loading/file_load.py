"""Full load for deliveries of standalone CSV files rather than archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.datasets import DATASETS, FILE_LINEAGE_COLUMNS, Dataset, declared_columns
from openslip.loading.inspection import quarantine_malformed, require_both_datasets
from openslip.loading.raw_load import ADDED_COLUMNS, load_with_rejects
from openslip.sinks.store import TableStore
from openslip.sources.csv_blocks import extract_field_values, extract_valid_records
from openslip.sources.csv_files import read_file_blocks
from openslip.sources.inference import infer_columns, assign_unique_column_names
from openslip.workspace import Scratch


def load_csv_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite both datasets' current and history tables from ``files``, which must be unique by ``path``.

    Unlike archives, files are not rejected as a whole. Malformed records go to ``malformed_records``, and
    those with an invalid date or amount go to the reject tables. Returns the ``outcome`` of every other record.
    """
    with Scratch(store.spark, "blocks") as scratch:
        blocks = scratch.keep(read_file_blocks(files))
        quarantine_malformed(blocks, store)
        require_both_datasets(blocks.where(F.isnotnull("header")))
        extra_schemas = infer_columns(
            extract_field_values(blocks.where(F.isnull("fault")), _undeclared_columns())
        )
        raw_by_dataset = {
            dataset: _extract_records(
                blocks, dataset, extra_schemas.get(dataset.name, {})
            )
            for dataset in DATASETS
        }
        return load_with_rejects(raw_by_dataset, store)


def _extract_records(
    blocks: DataFrame, dataset: Dataset, extra_types: dict[str, str]
) -> DataFrame:
    extra_columns = assign_unique_column_names(
        extra_types,
        reserved=(*dataset.columns, *FILE_LINEAGE_COLUMNS, *ADDED_COLUMNS, "further"),
    )
    dataset_blocks = blocks.where(F.col("dataset") == dataset.name)
    dataset_blocks = dataset_blocks.selectExpr(
        "path AS source_file", "dataset", "fault", "header", "first_index", "records"
    )
    records = extract_valid_records(
        dataset_blocks, dataset.columns, _undeclared_columns()
    )
    return records.selectExpr(
        *dataset.columns,
        *FILE_LINEAGE_COLUMNS,
        *(column.sql() for column in extra_columns)
    )


def _undeclared_columns() -> Column:
    return F.array_except("header", declared_columns("dataset"))
