"""Strict JSON parsing built on Spark's native parsers.

``from_json`` alone is too permissive for crawled response bodies. It ignores content after the first value,
accepts single quotes, and reads both the number 10 and the string "10" into a string field. These helpers
require exactly one complete value, and read fields as ``variant`` wherever their JSON type matters.
For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.binding import let

_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Numbers that may lose precision as a double: those with an exponent, or a fraction and over 15 digits.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+-?[0-9](?:(?=[0-9.]{16})[0-9]*+\.|[0-9.]*+[eE])"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object, ignoring whitespace. Never null.

    The text is wrapped in an array and followed by a sentinel, which is parsed as the second element
    only if the object is complete. The object's fields are skipped rather than deserialized.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end of text":true}]'))
    values = F.from_json(
        wrapped, "array<struct<`end of text`: boolean>>", _STRICT_READ_OPTIONS
    )
    return let(
        values,
        lambda parsed: F.when(
            F.size(parsed) == 2,
            parsed[0].isNotNull() & parsed[1]["end of text"].isNotNull(),
        ).otherwise(False),
    )


def is_array(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON array, ignoring whitespace. Never null."""
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), text, F.lit("]"))
    ).eqNullSafe(1)
    return (
        is_object(F.concat(F.lit('{"value":'), text, F.lit("}")))
        & text.rlike(r"\A\s*\[")
        & is_single_value
    )


def parse(text: Column, schema: str) -> Column:
    """Parse text that is known to be valid JSON. Fields that do not match the schema are null."""
    return F.from_json(text, schema, _STRICT_READ_OPTIONS)


def members(text: Column, schema: str) -> Column:
    """Parse the text with the given schema, or return null if it is not exactly one JSON object."""
    return F.when(is_object(text), parse(text, schema))


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits; otherwise return null."""
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is a JSON boolean; otherwise return null."""
    return _cast_if_type(value, "BOOLEAN")


def get_string_field(text: Column, key: str) -> Column:
    """Return the top-level field ``key`` of valid JSON text, or null if it is not a string."""
    return let(parse(text, f"{key} variant")[key], as_string)


def _encode_literals(text: Column) -> Column:
    """Encode each JSON string ``"s"`` as ``":s"`` and each floating-point literal ``n`` as ``"n:"``."""
    return F.regexp_replace(
        text, f'"({_STRING_BODY})"|(-?[0-9]++[.eE][0-9eE+-]*+)', '"$2:$1"'
    )


def _decode_literals(item: Column) -> Column:
    """Restore the JSON text of an encoded element that ``from_json`` has read into a string field."""
    quoted = F.to_json(F.array(F.substr(item, F.lit(2))))
    return (
        F.when(item.isNull(), "null")
        .when(item.startswith(":"), F.substr(quoted, F.lit(2), F.length(quoted) - 2))
        .when(item.endswith(":"), F.left(item, F.length(item) - 1))
        .otherwise(
            F.regexp_replace(item, f'("):({_STRING_BODY}")|"([^:]++):"', "$1$2$3")
        )
    )


def elements(text: Column, key: str | None = None) -> Column:
    """Return each array element as JSON text with its value preserved, or null if there is no array.

    ``text`` must be valid JSON: either the array itself or an object that holds it under ``key``. A direct
    parse is lossless for objects with ordinary numbers, but it unquotes string elements and rounds long
    decimals. Arrays that may contain either are parsed again with those literals encoded.
    """
    direct_items = (
        parse(text, f"{key} array<string>")[key]
        if key
        else parse(text, "array<string>")
    )
    encoded = _encode_literals(text)
    encoded_items = (
        parse(encoded, f"`:{key}` array<string>")[f":{key}"]
        if key
        else parse(encoded, "array<string>")
    )
    may_have_object_like_string = text.contains('"{') | text.contains('"\\u007')

    def reparse_if_lossy(items: Column) -> Column:
        all_objects = (
            F.forall(items, lambda item: item.startswith("{"))
            & ~may_have_object_like_string
        )
        is_lossless = items.isNull() | all_objects & ~text.rlike(_LOSSY_NUMBER_PATTERN)
        return F.when(is_lossless, items).otherwise(
            F.transform(encoded_items, _decode_literals)
        )

    return let(direct_items, reparse_if_lossy)


def id_texts(text: Column) -> Column:
    """Return a JSON array's integers and strings as strings, or null if the text is not exactly one array."""

    def to_id_string(element: Column) -> Column:
        return F.when(element.rlike(r"\A-?[0-9]+\z"), element).otherwise(
            as_string(F.try_parse_json(element))
        )

    return F.when(
        is_array(text), F.array_compact(F.transform(elements(text), to_id_string))
    )


def one_line(text: Column) -> Column:
    """Remove line breaks and indentation from valid JSON text, leaving the rest unchanged.

    JSON strings cannot contain raw line breaks, so only whitespace between tokens is removed.
    """
    return F.trim(F.regexp_replace(text, r"[\r\n][\r\n\t ]*", ""))


def to_json_line(record: Column) -> Column:
    """Serialize a struct to one line of JSON, preserving null fields and microsecond precision."""
    return F.to_json(record, _LOSSLESS_WRITE_OPTIONS)
