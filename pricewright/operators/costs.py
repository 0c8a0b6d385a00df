"""Pricing and margins based on actual purchase costs instead of the proxy cost derived from the median price."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, max_by, struct, try_divide, when

from pricewright.functions.curves import to_recommendation_columns, recompute_profits
from pricewright.functions.dates import month_start
from pricewright.functions.numeric import sum_or_zero
from pricewright.operators.cleaning import drop_undated_rows
from pricewright.operators.holdout import date_literal
from pricewright.operators.pricing import with_best_candidate
from pricewright.schemas import SERIES_KEYS


def filter_valid_costs(costs: DataFrame) -> DataFrame:
    """Keep cost records that have a stock code, an effective date and a positive unit cost."""
    return costs.dropna(subset=["stock_code", "valid_from", "unit_cost"]).filter(
        col("unit_cost") > 0
    )


def get_costs_as_of(costs: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return each product's cost as of a date. Among same-day records, the last one entered wins as the correction."""
    valid_costs = filter_valid_costs(costs).filter(
        col("valid_from") <= date_literal(as_of_date)
    )
    return valid_costs.groupBy("stock_code").agg(
        max_by("unit_cost", struct("valid_from", "cost_id")).alias("unit_cost")
    )


def recommend_at_costs(curves: DataFrame, current_costs: DataFrame) -> DataFrame:
    """Recommend prices using each product's actual cost, falling back to the assumed cost."""
    cost = coalesce("unit_cost", "unit_cost_assumed")
    source = when(col("unit_cost").isNotNull(), "actual").otherwise("proxy")
    updated_curves = curves.join(current_costs, "stock_code", "left").select(
        *SERIES_KEYS,
        cost.alias("unit_cost"),
        source.alias("cost_source"),
        recompute_profits("curve", cost).alias("curve")
    )
    return with_best_candidate(updated_curves).select(
        *SERIES_KEYS,
        "unit_cost",
        "cost_source",
        *to_recommendation_columns(col("winner"))
    )


def compute_monthly_margin(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate units, revenue and cost per product and month, using the cost in effect on each sale date.

    Sales and cost records are first aggregated into one timeline with a row per product and day, which keeps the
    forward-fill window small even when the data is skewed towards one product.
    """
    valid_costs = filter_valid_costs(costs).withColumnRenamed("valid_from", "sale_date")
    dated_sales = drop_undated_rows(sales).select(
        "stock_code", "sale_date", "qty", "revenue"
    )
    timeline = (
        dated_sales.unionByName(valid_costs, allowMissingColumns=True)
        .groupBy("stock_code", "sale_date")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum("revenue").alias("revenue"),
            max_by("unit_cost", "cost_id").alias("new_cost"),
        )
    )
    effective_cost = last("new_cost", ignorenulls=True).over(
        Window.partitionBy("stock_code").orderBy("sale_date")
    )
    daily_sales = timeline.withColumn("unit_cost", effective_cost).filter(
        col("qty").isNotNull()
    )

    has_cost = col("unit_cost").isNotNull()
    costed_revenue = sum_or_zero(when(has_cost, col("revenue")))
    total_cost = sum_or_zero(col("qty") * col("unit_cost"))
    return daily_sales.groupBy(
        "stock_code", month_start("sale_date").alias("sale_month")
    ).agg(
        F.sum("qty").alias("units"),
        F.sum("revenue").alias("revenue"),
        sum_or_zero(when(has_cost, col("qty"))).alias("costed_units"),
        costed_revenue.alias("costed_revenue"),
        total_cost.alias("total_cost"),
        try_divide(total_cost, costed_revenue).alias("cost_ratio"),
    )
