"""Numeric parsing and ratio helpers. Invalid or out-of-range values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FREE = "Free"


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 9 ASCII digits as an int."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a price such as ``19.99``, ``1,299.00`` or ``Free`` as a double."""
    amount = F.replace(text, F.lit(","), F.lit(""))
    is_numeric = amount.rlike(r"\A[0-9]+(\.[0-9]+)?\z")
    return F.when(text == FREE, 0.0).when(is_numeric, amount.try_cast("double"))


def true_share(flag: Column) -> Column:
    """Aggregate to the fraction of non-null flags that are true, or null if all flags are null."""
    return F.avg(flag.cast("int"))


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or null if there are no trials."""
    margin = z * F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + z * z / 4
    )
    lower_bound = (successes + z * z / 2 - margin) / (trials + z * z)
    return F.when(successes > 0, lower_bound).when(trials > 0, 0.0)
