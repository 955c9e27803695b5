"""Parse the JSON ``headers`` of receipts and opens, which have no fixed schema.

Only ``from_json`` with a string map schema accepts arbitrary objects, but it cannot distinguish ``"2"``
from ``2`` and it ignores trailing content. To work around this, every JSON string is prefixed before
parsing, and an end sentinel is appended. The sentinel has no prefix, so the input cannot forge it.
"""

from collections.abc import Callable
from string import ascii_letters, digits, punctuation

from pyspark.sql import Column
from pyspark.sql import functions as F

from openslip.functions.columns import ColumnOrName, to_column
from openslip.functions.patterns import char_class

_STRING_PREFIX = "s"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_PLAIN_TEXT = (
    char_class(
        ascii_letters + digits + " " + punctuation.replace('"', "").replace("\\", "")
    )
    + "*"
)
_PLAIN_VALUE = rf'"{_PLAIN_TEXT}"|0|-?[1-9]\d{{0,17}}|true|false|null'
_ENVELOPE_SCHEMA = "items array<map<string,string>>, unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def header_entries(text: ColumnOrName) -> Column:
    """Return the top-level ``(key, kind)`` pairs, or null unless the text is a single strictly valid JSON object.

    Duplicate keys keep their last value.
    """

    def to_typed_entries(headers: Column) -> Column:
        entries = F.map_entries(headers)
        keys = F.map_keys(headers)
        deduplicated = F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(
            F.filter(
                entries,
                lambda entry, i: ~F.array_contains(
                    F.slice(keys, i + 2, F.size(keys)), entry.key
                ),
            )
        )
        return F.transform(
            deduplicated,
            lambda entry: F.struct(
                _strip_string_prefix(entry.key).alias("key"),
                _json_type(entry.value).alias("kind"),
            ),
        )

    return _bind_once(_parse_json_object(text), to_typed_entries)


def get_header_value(text: ColumnOrName, name: str) -> Column:
    """Return the value of the last top-level key matching ``name`` (ASCII case-insensitive), if it is a string.

    Returns null unless the text is a single strictly valid JSON object. Most headers are flat objects with simple
    values, so a fast path validates and extracts them with one regex, several times faster than JSON parsing.
    """
    key_pattern = rf"(?i:\Q{name}\E)"
    member_pattern = rf'(?>"{key_pattern}": ?"({_PLAIN_TEXT})"|"(?!{key_pattern}"){_PLAIN_TEXT}": ?(?:{_PLAIN_VALUE}))'
    fast_path_value = F.regexp_extract(
        text, rf'^\{{(?:{member_pattern}(?:, ?(?=")|(?=\}})))*+\}}\z', 1
    )

    prefixed_key_pattern = rf"^{_STRING_PREFIX}{key_pattern}\z"
    matches = F.filter(
        F.map_entries(_parse_json_object(text)),
        lambda entry: entry.key.rlike(prefixed_key_pattern),
    )
    values = F.transform(
        matches,
        lambda entry: F.when(
            entry.value.startswith(_STRING_PREFIX), _strip_string_prefix(entry.value)
        ),
    )
    may_have_key = to_column(text).rlike(rf'"{key_pattern}"|\\')
    return F.coalesce(
        _bind_once(fast_path_value, lambda value: F.when(value != "", value)),
        F.when(may_have_key, F.try_element_at(values, F.lit(-1))),
    )


def strip_header_values(text: ColumnOrName) -> Column:
    """Replace plain string values with empty strings, reducing cardinality while preserving keys and types."""
    return F.regexp_replace(
        text, rf'\G((?:[^"]++|"{_PLAIN_TEXT}"\s*+:)*+"){_PLAIN_TEXT}"', '$1"'
    )


def extract_mail_client(user_agent: ColumnOrName) -> Column:
    """Extract the product name before the first ``/`` in a user agent, or null if it is empty."""
    return F.nullif(F.substring_index(user_agent, "/", 1), F.lit(""))


def _parse_json_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map with prefixed keys and string values, or return null if it is invalid."""

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["unparsed"].isNull()
            & (F.size(items) == 2)
            & F.map_contains_key(F.get(items, 1), "end")
        )
        return F.when(is_valid, F.get(items, 0))

    prefixed = F.regexp_replace(text, _JSON_STRING, f'"{_STRING_PREFIX}$1')
    envelope = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"end":0}]}'))
    return _bind_once(
        F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _strip_string_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_PREFIX) + 1))


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
