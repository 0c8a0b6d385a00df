"""Global ranks and cumulative sums without moving all rows to a single partition.

An unpartitioned window runs in a single task, as does each of the few partitions of a per-market window. Instead,
rows are range-partitioned; each partition computes local cumulative sums and adds the total of preceding partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from pricewright.sources.scratch import materialize

RANGE_COLUMN = "order_range"


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned by a total order and tagged with their partition ID."""

    ranged: DataFrame
    order: Sequence[Column | str]

    @classmethod
    def by(cls, df: DataFrame, *order: Column | str) -> "OrderedRows":
        """Split ``df`` into range partitions of similar size. ``order`` must have no ties, to prevent skew.

        Rows are materialized before repartitioning, so they are computed once and cannot change partition on a task
        retry, and again afterwards, so every consumer sees the same sampled range boundaries.
        """
        partitioned = (
            materialize(df)
            .repartitionByRange(*order)
            .withColumn(RANGE_COLUMN, spark_partition_id())
        )
        return cls(materialize(partitioned), order)

    def accumulate(
        self, values: dict[str, Column], within: Sequence[str] = ()
    ) -> "OrderedRows":
        """For each named value, add its inclusive cumulative sum as ``NAME`` and its total as ``NAME_total``.

        Sums are computed separately for each ``within`` group. A constant 1 gives a rank and a count. Values and
        grouping keys must not be null.
        """
        keys = [RANGE_COLUMN, *within]
        local_window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        local_sums = self.ranged.withColumns(
            {name: F.sum(value).over(local_window) for name, value in values.items()}
        )

        # These windows only process one row per range partition in each group.
        range_window = Window.partitionBy(*within).orderBy(RANGE_COLUMN)
        preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        subtotals = self.ranged.groupBy(*keys).agg(
            *[F.sum(value).alias(name) for name, value in values.items()]
        )
        offsets = subtotals.select(
            *keys,
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_before"
                )
                for name in values
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in values],
        )

        global_sums = {name: col(f"{name}_before") + col(name) for name in values}
        result = (
            local_sums.join(offsets, keys)
            .withColumns(global_sums)
            .drop(*[f"{name}_before" for name in values])
        )
        return replace(self, ranged=result)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(RANGE_COLUMN)
