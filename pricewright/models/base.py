"""The demand model interface used by pricing and backtests."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from pricewright.functions.hashing import stable_row_hash
from pricewright.functions.numeric import log_price, log_demand_to_units
from pricewright.session import get_shuffle_partitions


class DemandModel(ABC):
    """Estimates ln(1 + daily units) from the features of a panel row. Only ``predict`` has to be implemented."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""

    def predict_each(self, df: DataFrame, log_prices: Column) -> DataFrame:
        """Add ``predictions``: an array with the row's prediction at each element of ``log_prices``.

        The input is repartitioned first. Each row is then exploded, scored and re-aggregated within one task, so the
        exploded rows are never shuffled.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.withColumn("row_hash", stable_row_hash(df)).repartition(
            num_partitions, "row_hash"
        )
        exploded_df = partitioned_df.withColumn(
            "row_id", monotonically_increasing_id()
        ).select("*", posexplode_outer(log_prices).alias("position", "tried"))
        original = when(coalesce("position", lit(0)) == 0, struct(*df.columns))
        scored_df = self.predict(
            exploded_df.withColumns({"original": original, "log_price": col("tried")})
        )
        aggregated_df = scored_df.groupBy("row_hash", "row_id").agg(
            first("original", ignorenulls=True).alias("original"),
            sort_array(collect_list(struct("position", "prediction")))[
                "prediction"
            ].alias("predictions"),
        )
        return aggregated_df.select("original.*", "predictions")

    def demand_at_price(
        self, df: DataFrame, price: Column, output_col: str
    ) -> DataFrame:
        """Add the predicted units at ``price`` as ``output_col``. Rolling and calendar features stay as observed."""
        repriced_df = df.withColumns(
            {"observed_log_price": col("log_price"), "log_price": log_price(price)}
        )
        result_cols = {
            output_col: log_demand_to_units(col("prediction")),
            "log_price": col("observed_log_price"),
        }
        return (
            self.predict(repriced_df)
            .withColumns(result_cols)
            .drop("prediction", "observed_log_price")
        )
