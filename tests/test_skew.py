"""Tests that hot keys are distributed across tasks and that results are independent of partitioning."""

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, when
from pricewright.operators.ordering import RANGE_COLUMN, OrderedRows
from pricewright.operators.skew import salted_join
from tests.compare import assert_tables_equal

pytestmark = pytest.mark.usefixtures("as_if_large")
NUM_ROWS = 30_000


def max_group_size(df, key) -> int:
    return max(count for _, count in df.groupBy(key).count().collect())


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 20, col("id") % 1000)
    return spark.range(NUM_ROWS).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(900).select(
        least("id", lit(897)).alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, how):
    assert_tables_equal(
        salted_join(lopsided, lookup, ["key"], how), lopsided.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(lopsided, lookup):
    assert (
        max_group_size(lopsided.join(lookup, "key"), spark_partition_id())
        > NUM_ROWS / 2
    )
    assert (
        max_group_size(salted_join(lopsided, lookup, ["key"]), spark_partition_id())
        < NUM_ROWS / 4
    )


def test_salted_join_rejects_mismatched_join_key_types(lopsided, lookup):
    with pytest.raises(TypeError, match="same types"):
        salted_join(lopsided, lookup.withColumn("key", col("key").cast("int")), ["key"])


def test_running_sums_span_range_partitions_when_most_values_tie(spark):
    df = spark.range(NUM_ROWS).select(
        "id", (col("id") % 3).alias("group"), least("id", lit(500)).alias("value")
    )
    ordered = OrderedRows.by(df, "value", "id")
    assert max_group_size(ordered.ranged, RANGE_COLUMN) < NUM_ROWS / 4
    running_sums = ordered.accumulate({"rank": lit(1)}).accumulate(
        {"sum": col("value")}, within=["group"]
    )
    actual = running_sums.rows.toPandas().sort_values("id")
    assert list(actual["rank"]) == list(range(1, NUM_ROWS + 1))
    assert list(actual["sum"]) == list(actual.groupby("group")["value"].cumsum())
    assert list(actual["sum_total"]) == list(
        actual.groupby("group")["value"].transform("sum")
    )
