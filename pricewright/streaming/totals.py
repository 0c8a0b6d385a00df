"""Incremental sales aggregates: daily totals, latest pricing contexts and price floor breaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pricewright import schemas
from pricewright.functions.dates import week_start
from pricewright.operators import cleaning, panel
from pricewright.operators.changes import add_daily_totals
from pricewright.operators.constraints import get_price_floors
from pricewright.schemas import COUNTRY_DAY_KEYS, DATE, DOUBLE, LONG, TEXT, record
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.versioned import partition_by_month
from pricewright.streaming.live import LiveResult

PRODUCT_COUNTRY = ["stock_code", "country"]
RECENT_DAYS = record(
    stock_code=TEXT,
    country=TEXT,
    sale_date=DATE,
    line_count=LONG,
    qty=LONG,
    revenue=DOUBLE,
)
CONTEXTS = record(
    stock_code=TEXT,
    country=TEXT,
    sale_date=DATE,
    qty=LONG,
    price=DOUBLE,
    **dict.fromkeys(panel.ROLLING_MEANS, DOUBLE)
)
BREACHES = record(
    stock_code=TEXT,
    week_start=DATE,
    breach_lines=LONG,
    breach_units=LONG,
    lowest_price=DOUBLE,
    shortfall=DOUBLE,
)


class LiveDailySales(LiveResult):
    """Line count, units and quantity-weighted price per product, country and day."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.totals = self.table(
            "daily_totals", schemas.DAILY_TOTALS, partition_by_month("sale_date")
        )

    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        self.totals.merge(load_id, batch_df, add_daily_totals)

    def read(self) -> DataFrame:
        return panel.with_mean_price(cleaning.drop_undated_rows(self.totals.read()))


class LiveContexts(LiveResult):
    """The latest sale date and rolling features per product and country, regardless of arrival order.

    The features need a series' last eight sale dates: seven for the rolling window, plus one for the first price
    change. New lines never remove dates, so an evicted date is never needed again and the state stays bounded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.recent_days = self.table("recent_days", RECENT_DAYS)
        self.contexts = self.table("contexts", CONTEXTS)

    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        def merge_recent_days(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            daily_df = (
                existing_df.unionByName(incoming_df)
                .groupBy(*COUNTRY_DAY_KEYS)
                .agg(*panel.sum_measures())
            )
            return panel.get_latest_rows(
                daily_df, panel.ROLLING_ROWS + 1, PRODUCT_COUNTRY
            )

        updates_df = cleaning.drop_undated_rows(batch_df).select(*RECENT_DAYS.names)
        self.recent_days.merge(load_id, updates_df, merge_recent_days)
        features_df = panel.compute_latest_features(
            panel.with_mean_price(self.recent_days.read(parts_of=updates_df)),
            PRODUCT_COUNTRY,
        )
        self.contexts.merge(
            load_id,
            features_df,
            lambda existing_df, incoming_df: incoming_df,
            touching=updates_df,
        )

    def read(self) -> DataFrame:
        return self.contexts.read()


class LiveFloorBreaches(LiveResult):
    """Weekly totals of the sales made below a product's minimum advertised price."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits_df: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.floors = get_price_floors(limits_df)
        self.breaches = self.table(
            "breaches", BREACHES, partition_by_month("week_start")
        )

    def relevant(self, lines_df: DataFrame) -> DataFrame:
        sales_df = cleaning.drop_undated_rows(cleaning.sales(lines_df, self.settings))
        return sales_df.select(
            "stock_code",
            week_start("sale_date").alias("week_start"),
            "unit_price",
            "qty",
        )

    def condensed(self, sales_df: DataFrame) -> DataFrame:
        """Pre-aggregate lines by price so that best-selling products do not skew the join with the price floors."""
        return sales_df.groupBy(
            "stock_code", "week_start", col("unit_price").alias("lowest_price")
        ).agg(count("*").alias("breach_lines"), F.sum("qty").alias("breach_units"))

    def _add_breaches(
        self, existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        below_floor_df = incoming_df.join(self.floors, "stock_code").filter(
            col("lowest_price") < col("floor")
        )
        breaches_df = below_floor_df.withColumn(
            "shortfall", (col("floor") - col("lowest_price")) * col("breach_units")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("breach_lines", "breach_units", "shortfall")
        ]
        weekly_groups = existing_df.unionByName(breaches_df.drop("floor")).groupBy(
            "stock_code", "week_start"
        )
        return weekly_groups.agg(
            *sum_exprs, F.min("lowest_price").alias("lowest_price")
        )

    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        self.breaches.merge(load_id, batch_df, self._add_breaches)

    def read(self) -> DataFrame:
        return self.breaches.read()
