"""Deterministic hashes for use as shuffle keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64


def stable_row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries.

    Floating-point columns are excluded: a recomputed sum can differ in its last digit, which could send the row to a
    different partition and cause it to be dropped or duplicated.
    """
    non_float_cols = [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return xxhash64(lit(0), *non_float_cols)
