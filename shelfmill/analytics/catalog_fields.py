"""Parse typed values from the catalog's free-text fields. Each function expects one record per app."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.dates import (
    truncate_to_day,
    parse_release_date,
    detect_date_grain,
)
from shelfmill.functions.markup import plain_text
from shelfmill.operators.frames import evaluate_once

MB_PER_GB = 1024

# Output column -> (section index, label). Section 0 comes before "Recommended:" and section 1 after it.
REQUIREMENT_FIELDS = {
    "min_memory_mb": (0, "Memory:"),
    "min_storage_mb": (0, "Storage:"),
    "rec_memory_mb": (1, "Memory:"),
    "rec_storage_mb": (1, "Storage:"),
}


def with_release_date(catalog: DataFrame) -> DataFrame:
    """Add ``released_on``: the first day of the period given by the release date, or null if unparseable."""
    return evaluate_once(catalog, released_on=parse_release_date(F.col("release_date")))


def release_dates(catalog: DataFrame) -> DataFrame:
    """Return each app's release date, its granularity, and whether it was in the future at crawl time."""
    released_on = F.col("released_on")
    grain = F.when(released_on.isNull(), "unknown").otherwise(
        detect_date_grain(F.col("release_date"))
    )
    is_upcoming = released_on > truncate_to_day("crawled_at")
    return with_release_date(catalog).select(
        "appid", released_on, grain.alias("grain"), is_upcoming.alias("upcoming")
    )


def descriptions(catalog: DataFrame) -> DataFrame:
    """Return each app's description as plain text, with its word count."""
    texts = catalog.select(
        "appid", plain_text(F.col("about_the_game")).alias("plain_text")
    )
    n_words = F.when(F.col("plain_text") == "", 0).otherwise(
        F.array_size(F.split("plain_text", " "))
    )
    return texts.withColumn("n_words", n_words)


def _parse_megabytes(section: Column, label: str) -> Column:
    """Parse the size directly after the first occurrence of ``label`` in ``section``, in megabytes."""
    pattern = rf"(?i){label}(?: ?([0-9]+(?:\.[0-9]+)?) ?([MG])B)?"
    amount, unit = (F.regexp_extract(section, pattern, group) for group in (1, 2))
    return amount.try_cast("double") * F.when(unit.isin("G", "g"), MB_PER_GB).otherwise(
        1
    )


def with_requirements(catalog: DataFrame) -> DataFrame:
    """Add the minimum and recommended memory and storage, in megabytes."""
    sections = F.split(plain_text(F.col("pc_requirements")), "(?i)Recommended:", 2)
    size_columns = {
        name: _parse_megabytes(F.get("sections", section), label)
        for name, (section, label) in REQUIREMENT_FIELDS.items()
    }
    return (
        catalog.withColumn("sections", sections)
        .withColumns(size_columns)
        .drop("sections")
    )


def system_requirements(catalog: DataFrame) -> DataFrame:
    """Return each app's minimum and recommended memory and storage, in megabytes."""
    return with_requirements(catalog).select("appid", *REQUIREMENT_FIELDS)
