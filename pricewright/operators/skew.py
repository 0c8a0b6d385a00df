"""Salted joins for tables with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from pricewright.functions.hashing import stable_row_hash
from pricewright.session import get_shuffle_partitions

MAX_HOT_KEYS = 1_000
MAX_TRACKED_KEYS = 10_000
# Keep salt buckets much smaller than a shuffle partition, since several can hash to the same partition.
SALT_BUCKETS_PER_TASK = 8
MIN_ROWS_PER_SALT_BUCKET = 100


def key_sketch(keys: Sequence[str]) -> Column:
    """Return a fixed-size aggregate of the row count and the most frequent key hashes with approximate counts."""
    top_keys = call_function(
        "approx_top_k", xxhash64(*keys), lit(MAX_HOT_KEYS), lit(MAX_TRACKED_KEYS)
    )
    return struct(F.count("*").alias("total"), top_keys.alias("leaders")).alias(
        "sketch"
    )


def _salt_bucket_count(sketch: Row, keys: Sequence[str], num_partitions: int) -> Column:
    """Return the number of salt buckets for each row's join key."""
    key_hash, (total_rows, top_keys) = xxhash64(*keys), sketch
    bucket_size = max(
        total_rows / (SALT_BUCKETS_PER_TASK * num_partitions), MIN_ROWS_PER_SALT_BUCKET
    )
    map_entries = [
        f"{hashed}L, {math.ceil(count / bucket_size)}"
        for hashed, count in top_keys
        if count > bucket_size
    ]
    return (
        coalesce(
            try_element_at(expr(f"map({', '.join(map_entries)})"), key_hash), lit(1)
        )
        if map_entries
        else lit(1)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
    sketch: Row | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting hot keys to spread them across partitions.

    Only lookup rows for hot keys are replicated. The result matches a regular inner, left, semi or anti join
    regardless of the sketch's accuracy. Hot keys are detected in ``df`` by default; pass ``skew_of`` to scan a
    cheaper DataFrame, or ``sketch`` to reuse a precomputed ``key_sketch``.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides, or their hashes differ"
        )
    sketch = (
        sketch
        or (df if skew_of is None else skew_of)
        .agg(key_sketch(keys))
        .collect()[0]
        .sketch
    )
    num_buckets = _salt_bucket_count(
        sketch, keys, get_shuffle_partitions(df.sparkSession)
    )
    # Include the partition ID so that exact duplicates are also spread across buckets.
    salt = pmod(xxhash64(spark_partition_id(), stable_row_hash(df)), num_buckets)
    salted_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        df.withColumn("salt", salt)
        .join(salted_lookup, [*keys, "salt"], how)
        .drop("salt")
    )
