"""Whitespace normalization, tokenization and bigrams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.binding import let

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def name_key(name: Column) -> Column:
    """Strip and lowercase a name for use as a join or grouping key."""
    return F.lower(strip(name))


def words(text: Column) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def bigrams(tokens: Column) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""

    def join_adjacent(items: Column) -> Column:
        next_tokens = F.slice(items, 2, F.array_size(items))
        return F.transform(
            next_tokens, lambda token, pos: F.concat_ws(" ", items[pos], token)
        )

    return let(tokens, join_adjacent)
