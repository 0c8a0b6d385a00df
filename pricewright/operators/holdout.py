"""Time-based train/holdout split with a single cutoff date for all series."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from pricewright.functions.numeric import sum_or_zero
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings


def get_last_sale_date(panel: DataFrame) -> date | None:
    return panel.agg(F.max("sale_date")).collect()[0][0]


def days_before(day: date | None, days: int) -> date | None:
    return day and day - timedelta(days=days)


def date_literal(day: date | None) -> Column:
    return lit(day and day.isoformat()).cast("date")


@dataclass(frozen=True)
class TimeSplit:
    """A panel split at ``cutoff``, the last day of the training period (None if the panel is empty)."""

    panel: DataFrame
    cutoff: date | None

    @property
    def in_holdout(self) -> Column:
        return col("sale_date") > date_literal(self.cutoff)

    @property
    def train(self) -> DataFrame:
        return self.panel.filter(~self.in_holdout)

    @property
    def holdout(self) -> DataFrame:
        return self.panel.filter(self.in_holdout)

    def earlier(self, holdout_days: int) -> "TimeSplit":
        """Split the training set again, holding out its last ``holdout_days`` days."""
        return TimeSplit(self.train, days_before(self.cutoff, holdout_days))


def stage_counts(split: TimeSplit) -> DataFrame:
    """Return one row with the counts of panel rows, products, training rows, holdout rows and series to price."""
    counts = split.panel.groupBy(*SERIES_KEYS).agg(
        count("*").alias("rows"), count_if(split.in_holdout).alias("late")
    )
    return counts.agg(
        sum_or_zero("rows").alias("panel_rows"),
        count_distinct("stock_code").alias("skus"),
        sum_or_zero(col("rows") - col("late")).alias("train_rows"),
        sum_or_zero("late").alias("holdout_rows"),
        count("*").alias("recommendations"),
    )


def split_by_time(panel: DataFrame, settings: Settings = DEFAULTS) -> TimeSplit:
    """Hold out the last ``settings.holdout_days`` days. This scans the dates once, so pass a materialized panel."""
    return TimeSplit(
        panel, days_before(get_last_sale_date(panel), settings.holdout_days)
    )
