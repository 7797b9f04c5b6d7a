"""Persist trained models as Parquet tables with one row per named array, on any file system Spark can write to.

Arrays are serialized in NumPy's ``.npy`` format with pickling disabled, so loading a model cannot execute code.
"""

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import storage


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def arrays_to_rows(spark: SparkSession, **arrays: ArrayLike) -> DataFrame:
    """Serialize model parameters to a DataFrame with one (``name``, ``array``) row per parameter."""
    table = pa.table(
        {"name": list(arrays), "array": list(map(_serialize_array, arrays.values()))}
    )
    return spark.createDataFrame(table).coalesce(1)


def read_model_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of the latest model saved at ``path``."""
    return spark.read.parquet(storage.resolve_current_path(spark, path))


def rows_to_arrays(model_df: DataFrame) -> dict[str, np.ndarray]:
    """Deserialize the arrays produced by ``arrays_to_rows``, skipping rows with a null ``name``."""
    named_rows = (
        model_df.where(F.col("name").isNotNull()).select("name", "array").collect()
    )
    return {
        name: np.load(BytesIO(array), allow_pickle=False) for name, array in named_rows
    }
