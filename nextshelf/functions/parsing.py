"""Strict parsing of text fields and JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Matches an optional sign followed by ASCII digits, with no surrounding characters.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Matches the contents of a JSON string, excluding the enclosing quotes.
JSON_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer, returning null for padded, decimal, out-of-range or non-numeric input."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def strip_quotes(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    return F.when(
        text.like('"%"'), text.substr(F.lit(2), F.length(text) - 2)
    ).otherwise(text)


def parse_json_structure(text: Column) -> Column:
    """Return compact JSON with string values blanked, or null unless the text is one JSON value.

    Parsing is streamed, so the variant size limit does not apply. The parser stops after the first
    value, so the text is wrapped in an array with its own hash as a trailing sentinel to force the
    entire input to be validated. The parser's output also does not distinguish nested JSON from a
    string containing JSON, so all strings except object keys are blanked.
    """
    blanked = F.regexp_replace(
        text,
        rf'"(?:({JSON_STRING_BODY_PATTERN})(?="\s*:)|{JSON_STRING_BODY_PATTERN})"',
        '"$1"',
    )
    sentinel = F.xxhash64(text).cast("string")
    parsed = array_parts(
        F.concat(F.lit("["), blanked, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_document(elements: Column) -> Column:
        is_complete = (F.size(elements) == 2) & (F.get(elements, 1) == sentinel)
        return F.when(is_complete, F.coalesce(elements[0], F.lit("null")))

    return F.transform(F.array(parsed), extract_document)[0]


def array_parts(document: Column) -> Column:
    """Return a JSON array's elements as strings, or null for non-arrays.

    Intended for the output of ``parse_json_structure`` or a value nested in it.
    """
    return F.when(
        document.startswith("["),
        F.from_json(document, "array<string>", STRICT_JSON_OPTIONS),
    )


def object_parts(document: Column) -> Column:
    """Parse ``parse_json_structure`` output as a map of strings, returning null for non-objects."""
    return F.when(document.startswith("{"), F.from_json(document, "map<string,string>"))


def parse_json_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def parse_json_integer(value: Column) -> Column:
    """Parse a 64-bit JSON integer. Anything else, including ``7.0`` and ``"7"``, yields null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_json_number_array(value: Column) -> Column:
    """Parse a JSON array of finite numbers as ``array<double>``. Anything else yields null."""
    # In serialised JSON, strings and infinities are quoted, and null, true and false contain
    # letters other than E, so none of them match.
    is_numeric_array = F.to_json(value).rlike(r"\A\[[-+0-9.,E]*\]\z")
    return F.when(is_numeric_array, value.try_cast("array<double>"))
