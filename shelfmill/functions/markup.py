"""Convert stored HTML fragments to plain text."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.text import normalize_whitespace

_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = r"<(script|style)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>|\z)"
_TAG = r"<[a-z/][^>]*+>"

# Numeric entities with more digits than any code point. Python raises on very long digit strings.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def unescape(text: str) -> str:
    """Decode the named and numeric HTML entities in a string, in a single pass."""
    return html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in a single pass. Uses a Python UDF because Spark has no named-entity lookup."""

    @F.arrow_udf("string")
    def decode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and unescape(value) for value in texts.to_pylist()], texts.type
        )

    return decode(text)


def plain_text(fragment: Column) -> Column:
    """Strip tags, comments, scripts and styles, then decode entities and normalize whitespace."""
    without_markup = F.regexp_replace(
        fragment, f"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|{_TAG}", " "
    )
    return normalize_whitespace(decode_entities(without_markup))
