"""Let-binding for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it.

    Spark's subexpression elimination does not apply across lambdas or conditional branches.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
