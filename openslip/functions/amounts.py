"""Parse transaction amounts from point-of-sale text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from openslip.functions.columns import ColumnOrName

# The amount format the loader recognizes: digits, a decimal point, digits.
LOADED_AMOUNT_PATTERN = r"[0-9]+\.[0-9]+"

_CURRENCY_OR_SPACE = r"[ $€]|USD|EUR"
_INTEGER_PART = r"(?:\d{1,14}|\d{1,3}(?:,\d{3}){1,3}|\d{1,2}(?:,\d{3}){4})"
_FRACTION = r"\.\d{1,4}"
_NUMBER = rf"(?:{_INTEGER_PART}(?:{_FRACTION})?|{_FRACTION})"
_SIGNED_NUMBER = rf"^(?:[+-]?{_NUMBER}|\({_NUMBER}\))\z"


def extract_amount(text: ColumnOrName) -> Column:
    """Extract the first ``digits.digits`` match as a double, or null if there is none.

    The loader uses this rule for stored amounts, and it is lossy: ``-5.50`` gives 5.5,
    ``$1,234.50`` gives 234.5 and ``12`` gives null. ``signed_amount`` parses all three without loss.
    """
    return F.regexp_extract(text, LOADED_AMOUNT_PATTERN, 0).try_cast("double")


def signed_amount(text: ColumnOrName) -> Column:
    """Parse an exact decimal amount, or return null unless the text is one number with optional currency markers.

    Supports a sign or accounting-style parentheses, thousands separators and up to four decimal places.
    """
    number_text = F.regexp_replace(text, _CURRENCY_OR_SPACE, "")
    return F.when(
        number_text.rlike(_SIGNED_NUMBER),
        F.translate(number_text, "(),", "-").try_cast("decimal(18,4)"),
    )
