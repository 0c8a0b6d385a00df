"""Coverage reports on the data excluded from the panel under the current and alternative settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    explode,
    inline,
    lit,
    shiftright,
    size,
    struct,
    when,
)

from pricewright.functions.numeric import sum_or_zero
from pricewright.operators import cleaning
from pricewright.operators.markets import OTHER_MARKET, get_top_countries, with_markets
from pricewright.operators.panel import product_window
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import materialize

MAX_SWEPT_MARKETS = 62


def cleaning_funnel(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the lines, units and products per country that each rule removes, and those that reach the panel."""
    rule = cleaning.classify_line(settings)
    line_outcome = when(
        (rule == cleaning.OUTCOME_KEPT) & col("invoice_date").isNull(), "undated"
    ).otherwise(rule)
    day = when(rule == cleaning.OUTCOME_KEPT, col("invoice_date").cast("date")).alias(
        "day"
    )
    grouped = cleaning.standardize_keys(lines).groupBy(
        "stock_code", "country", line_outcome.alias("judged"), day
    )
    totals = materialize(
        grouped.agg(
            count("*").alias("line_count"), sum_or_zero("quantity").alias("units")
        )
    )
    sales = with_markets(
        totals.filter(col("judged").isin(cleaning.OUTCOME_KEPT, "undated")),
        settings.top_countries,
    )
    observations = sales.groupBy("stock_code").agg(
        count_distinct("country_top", "day").alias("count")
    )
    outcome_totals = totals.groupBy("stock_code", "country", "judged").agg(
        F.sum("line_count").alias("line_count"), F.sum("units").alias("units")
    )
    outcome = (
        when(col("judged") != cleaning.OUTCOME_KEPT, col("judged"))
        .when(col("count") < settings.min_obs, "sparse_sku")
        .otherwise("used")
    )
    return (
        outcome_totals.join(observations, "stock_code", "left")
        .groupBy("country", outcome.alias("outcome"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            count("*").alias("skus"),
        )
    )


def compute_product_coverage(daily_sales: DataFrame, min_obs: int) -> DataFrame:
    """Summarize each product's daily observations and flag whether there are enough to model it."""
    # Set sizes are bounded by the number of dates and markets, and unlike distinct counts they need no second shuffle.
    return (
        daily_sales.repartition("stock_code")
        .groupBy("stock_code")
        .agg(
            count("*").alias("observations"),
            size(collect_set("sale_date")).cast("bigint").alias("sale_days"),
            size(collect_set("country_top")).alias("markets"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            (count("*") >= min_obs).alias("kept"),
        )
    )


def sweep_panel_settings(
    sales: DataFrame,
    top_counts: Sequence[int],
    min_observations: Sequence[int],
    holdout_weeks: Sequence[int],
) -> DataFrame:
    """Compute the panel, train and holdout sizes for every combination of settings, without building any panel.

    A bitmask with one bit per country rank records where a product sold each day, which gives its row count for any
    number of markets.
    """
    max_top_n = max(top_counts)
    if max_top_n > MAX_SWEPT_MARKETS:
        raise ValueError(f"At most {MAX_SWEPT_MARKETS} top countries can be compared")
    rank = array_position(
        lit(get_top_countries(sales, max_top_n)).cast("array<string>"), col("country")
    ).cast("int")
    bit_index = when((rank > 0) & (col("country") != OTHER_MARKET), rank - 1).otherwise(
        max_top_n
    )
    daily_sales = (
        cleaning.drop_undated_rows(sales)
        .groupBy("stock_code", "sale_date")
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
                "ranks"
            ),
            F.sum("qty").alias("qty"),
        )
    )

    def count_markets(rank_mask, top_n: int):
        return bit_count(rank_mask.bitwiseAND((1 << top_n) - 1)) + (
            shiftright(rank_mask, top_n) != 0
        ).cast("int")

    is_first_day = col("sale_date") == F.min("sale_date").over(product_window())
    stats_by_top_n = [
        struct(
            lit(top_n).alias("top_countries"),
            count_markets(col("ranks"), top_n).alias("rows"),
            F.sum(count_markets(col("ranks"), top_n))
            .over(product_window())
            .alias("observations"),
            when(
                is_first_day,
                count_markets(bit_or("ranks").over(product_window()), top_n),
            ).alias("series"),
        )
        for top_n in top_counts
    ]
    thresholds = explode(lit(list(min_observations)))
    weeks = explode(lit(list(holdout_weeks)))
    exploded = daily_sales.withColumn("layouts", array(*stats_by_top_n)).select(
        "sale_date", "qty", inline("layouts")
    )
    eligible = exploded.withColumn("min_obs", thresholds).filter(
        col("observations") >= col("min_obs")
    )
    per_day = eligible.groupBy("top_countries", "min_obs", "sale_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("qty").alias("qty"),
        count("series").alias("skus"),
        F.sum("series").alias("series"),
    )

    # Add a placeholder row per combination so that those with an empty panel still appear in the output.
    placeholders = sales.sparkSession.range(1).select(
        explode(lit(list(top_counts))).alias("top_countries")
    )
    per_day = per_day.unionByName(
        placeholders.withColumn("min_obs", thresholds), allowMissingColumns=True
    )
    last_day = F.max("sale_date").over(Window.partitionBy("top_countries", "min_obs"))
    split = per_day.withColumn("last_day", last_day).withColumn("holdout_weeks", weeks)
    cutoff = date_sub("last_day", 7 * col("holdout_weeks"))
    return split.groupBy("top_countries", "min_obs", "holdout_weeks").agg(
        sum_or_zero("rows").alias("panel_rows"),
        sum_or_zero("skus").alias("skus"),
        sum_or_zero("series").alias("series_count"),
        sum_or_zero("qty").alias("units"),
        F.max(cutoff).alias("cutoff_date"),
        sum_or_zero(when(col("sale_date") <= cutoff, col("rows"))).alias("train_rows"),
        sum_or_zero(when(col("sale_date") > cutoff, col("rows"))).alias("holdout_rows"),
    )
