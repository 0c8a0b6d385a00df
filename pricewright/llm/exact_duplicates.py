"""Exact deduplication using MSD radix partitioning. Bytes are compared directly, so there are no hash collisions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    row_number,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from pricewright.llm.arrays import with_columns_evaluated_once, record
from pricewright.llm.documents import WHITESPACE, select_texts, sanitise_text
from pricewright.session import get_shuffle_partitions
from pricewright.sources.scratch import Store, materialize, workspace

FIRST_CHUNK_BYTES = 32
CHUNK_GROWTH_FACTOR = 64
SALTS_PER_TASK = 4
# Texts of different lengths cannot be equal, so the remaining byte count is part of the bucket key.
BUCKET_KEYS = ["parent", "bytes_left", "digit"]


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text).cast(
        "binary"
    )


def _split(df: DataFrame, chunk_bytes: int, store: Store) -> DataFrame:
    """Split each group on its next ``chunk_bytes`` bytes, setting ``rest`` to null for unique or fully consumed rows.

    Bucket counts are partially aggregated before the shuffle and joined back on a salted key, so a large group of
    duplicates does not skew a single partition.
    """
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    keyed_df = df.withColumns(
        {
            "bytes_left": octet_length("rest"),
            "digit": substring("rest", 1, chunk_bytes),
            "rest": substr("rest", lit(chunk_bytes + 1)),
            "salt": pmod(F.hash("doc_id"), lit(num_salts)),
        }
    )
    sort_key = record(
        fewer_chars=-col("n_chars"),
        unnamed=col("doc_id").isNull(),
        doc_id=col("doc_id"),
    )
    buckets = keyed_df.groupBy(*BUCKET_KEYS).agg(
        count("*").alias("size"),
        F.min(sort_key)["doc_id"].alias("best"),
        collect_set("salt").alias("salt"),
    )
    # Materialize immediately so the generated bucket ids are stable across downstream task retries.
    multi_row_buckets = store(
        buckets.filter(col("size") > 1).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    is_unique = col("size").isNull()
    salted_buckets = multi_row_buckets.withColumn("salt", explode("salt")).hint(
        "shuffle_hash"
    )
    return keyed_df.join(salted_buckets, [*BUCKET_KEYS, "salt"], "left").select(
        "doc_id",
        "n_chars",
        "text_sha256",
        when(is_unique, col("doc_id")).otherwise(col("best")).alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        col("number").alias("parent"),
        when(~is_unique & (col("bytes_left") > chunk_bytes), col("rest")).alias("rest"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    first_digit: int = FIRST_CHUNK_BYTES,
    growth: int = CHUNK_GROWTH_FACTOR,
) -> DataFrame:
    """Group rows with identical text, ignoring whitespace, and return one result row per input row.

    All rows start in one group, which is split on successive byte chunks until each subgroup has one row or its text
    is fully consumed. Only unresolved rows and their remaining bytes pass to the next iteration. The first chunk is
    ``first_digit`` bytes and each later one is ``growth`` times as large, so long duplicates need few iterations.

    The canonical row of a group has the most code points, with ties broken by smallest ``doc_id`` (nulls last).
    Returns ``doc_id``, ``keep_id`` (the canonical row's id), ``group_size``, ``kept`` (whether the two ids match, so
    also true for repeats of the canonical row) and ``text_sha256`` (informational only). Null, empty and
    whitespace-only texts form a single group.
    """
    if first_digit < 1 or growth < 1:
        raise ValueError("first_digit and growth must be positive")
    unresolved_df = with_columns_evaluated_once(
        select_texts(docs), rest=_remove_whitespace(col("text"))
    ).select(
        "doc_id",
        length("text").alias("n_chars"),
        sha2("rest", 256).alias("text_sha256"),
        lit(0).cast("long").alias("parent"),
        "rest",
    )
    resolved_dfs, chunk_bytes = [], first_digit
    with workspace(docs.sparkSession) as store:
        while not resolved_dfs or not unresolved_df.isEmpty():
            split_df = store(_split(unresolved_df, chunk_bytes, store))
            resolved_dfs.append(split_df.filter(col("rest").isNull()))
            unresolved_df, chunk_bytes = split_df.filter(col("rest").isNotNull()), min(
                chunk_bytes * growth, 2**30
            )
        is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        result_df = reduce(DataFrame.union, resolved_dfs)
        return materialize(
            result_df.select(
                "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, with all columns, even if ids are null or duplicated.

    Repeated rows are deduplicated within each task before the shuffle, so they cannot cause partition skew.
    """
    canonical_df = find_exact_duplicates(docs).filter("kept")
    canonical_keys = canonical_df.select(
        record(id=col("doc_id"), text=col("text_sha256")).alias("key")
    ).distinct()
    # The hash is only used to distinguish rows that share an id.
    join_key = record(
        id=col("doc_id").cast("long"),
        text=sha2(_remove_whitespace(sanitise_text()), 256),
    )
    keyed_df = docs.select(
        join_key.alias("key"),
        length(sanitise_text()).alias("n_chars"),
        struct("*").alias("row"),
    )
    row_num = row_number().over(Window.partitionBy("key").orderBy(desc("n_chars")))
    # Use an inner join: the optimiser would push a semi join, and its shuffle, below the window.
    return (
        keyed_df.withColumn("place", row_num)
        .filter("place = 1")
        .join(canonical_keys, "key")
        .select("row.*")
    )
