"""Shared training utilities: the holdout split and feature hashing.

Features are hashed into a fixed number of slots, so the size of a model does not grow with the data.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7
HOLD_OUT_MODULUS = 5
FEATURE_SLOTS = 2**16


def is_held_out(key: str) -> Column:
    """Return whether a row is held out of training for evaluation, based on its ID column ``key``."""
    return (F.col(key) % HOLD_OUT_MODULUS == 0).alias("held_out")


def with_features(rows: DataFrame, binary: bool = False) -> DataFrame:
    """Replace the ``tokens`` array with a hashed ``features`` vector."""
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=FEATURE_SLOTS,
        binary=binary,
    )
    return hasher.transform(rows).drop("tokens")


def slot_of(token: Column) -> Column:
    """Hash a token to its slot ID, as a string. A vocabulary of size ``FEATURE_SLOTS`` then covers every token."""
    return F.pmod(F.xxhash64(token), FEATURE_SLOTS).cast("string")
