"""Dataset definitions for the receipt and open events in a delivery."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.functions.addresses import extract_address
from openslip.functions.amounts import extract_amount

# Record lineage columns, also used to break ties between versions with the same id and date.
FILE_LINEAGE_COLUMNS = ("source_file", "index")
ARCHIVE_COLUMNS = ("archive_id", "archive_path")
ARCHIVE_LINEAGE_COLUMNS = (*ARCHIVE_COLUMNS, "member_no", "index")


@dataclass(frozen=True)
class Dataset:
    """A type of CSV input and its target current and history tables."""

    name: str
    columns: tuple[str, ...]
    cleaners: Mapping[str, Callable[[str], Column]] = field(
        default_factory=dict, compare=False
    )

    @property
    def history_name(self) -> str:
        """Name of the history table, which stores superseded rows."""
        return f"{self.name}_historical"

    @property
    def versions_name(self) -> str:
        """Name of the table containing all row versions from the last full load, current or superseded."""
        return f"{self.name}_loaded"

    @property
    def rejects_name(self) -> str:
        """Name of the table containing records rejected during a load."""
        return f"{self.name}_rejects"

    def claims(self, path_col: str) -> Column:
        """Check whether the path in ``path_col`` belongs to this dataset, by case-sensitive substring match."""
        return F.col(path_col).contains(self.name) & F.col(path_col).contains(".csv")

    def claims_name(self, path: str) -> bool:
        """Apply the ``claims`` check to a single path string, for use inside a task."""
        return self.name in path and ".csv" in path

    def clean_values(self, df: DataFrame) -> DataFrame:
        """Apply the dataset's cleaners to the string columns present in ``df``. The date is left unchanged."""
        return df.withColumns(
            {
                name: clean(name)
                for name, clean in self.cleaners.items()
                if name in df.columns
            }
        )


OPENS = Dataset("open_events", ("id", "receipt_id", "date", "headers"))
RECEIPTS = Dataset(
    "receipt_events",
    ("id", "date", "brand_id", "trans_amt", "email_address", "headers"),
    {"trans_amt": extract_amount, "email_address": extract_address},
)
DATASETS = (OPENS, RECEIPTS)
KNOWN_COLUMNS = (
    "id",
    "receipt_id",
    "date",
    "brand_id",
    "trans_amt",
    "email_address",
    "headers",
)


def match_datasets(path_col: str) -> Column:
    """Return an array of the dataset names (zero, one or both) that match the path in ``path_col``."""
    return F.array_compact(
        F.array(
            *[F.when(dataset.claims(path_col), dataset.name) for dataset in DATASETS]
        )
    )


def declared_columns(dataset_col: str) -> Column:
    """Return the declared column names for the dataset named in ``dataset_col``."""
    return F.coalesce(
        *[
            F.when(F.col(dataset_col) == ds.name, F.lit(list(ds.columns)))
            for ds in DATASETS
        ]
    )
