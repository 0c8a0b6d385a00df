"""Price and sales history analysis. All windows partition by product or series and reuse the panel's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    median,
    sequence,
    try_divide,
    unix_date,
    when,
)

from pricewright.functions.numeric import TOLERANCE
from pricewright.operators.panel import ROLLING_ROWS, date_asc_window, product_window
from pricewright.schemas import SERIES_KEYS, SERIES_DAY_KEYS

OUTLIER_FACTOR = 3
PRICE_CHANGE_THRESHOLD = 0.1
DAYS_PER_WEEK = 7


def flag_price_outliers(panel: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Add the product's ``median_price``, the ``price_ratio`` to it, and the outlier ``side`` (high, low or null)."""
    ratio = try_divide("price", "median_price")
    side = when(ratio > factor + TOLERANCE, "high").when(
        ratio < 1 / factor - TOLERANCE, "low"
    )
    with_median = panel.withColumn(
        "median_price", median("price").over(product_window())
    )
    return with_median.withColumns({"price_ratio": ratio, "side": side})


def with_trimmed_range(panel: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Flag price outliers and add each product's minimum and maximum price excluding them."""
    inlier_price = when(col("side").isNull(), col("price"))
    bounds = {
        "trimmed_min_price": F.min(inlier_price),
        "trimmed_max_price": F.max(inlier_price),
    }
    return flag_price_outliers(panel, factor).withColumns(
        {name: agg.over(product_window()) for name, agg in bounds.items()}
    )


def impute_price_outliers(
    panel: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return daily sales with outlier prices replaced by the product's median non-outlier price."""
    inlier_price = when(col("side").isNull(), col("price"))
    imputed_price = coalesce(inlier_price, median(inlier_price).over(product_window()))
    return flag_price_outliers(panel, factor).select(
        *SERIES_DAY_KEYS, "qty", imputed_price.alias("price")
    )


def find_price_outliers(panel: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below the product median, with the trimmed price range."""
    return with_trimmed_range(
        panel.select(*SERIES_DAY_KEYS, "qty", "price"), factor
    ).filter(col("side").isNotNull())


def detect_price_changes(
    panel: DataFrame, threshold: float = PRICE_CHANGE_THRESHOLD
) -> DataFrame:
    """Return rows whose relative price change exceeds ``threshold`` in magnitude, with mean demand before and after."""
    previous_price = F.lag("price").over(date_asc_window())
    changes = panel.select(
        *SERIES_DAY_KEYS,
        previous_price.alias("previous_price"),
        "price",
        (try_divide("price", previous_price) - 1).alias("price_change"),
        datediff("sale_date", F.lag("sale_date").over(date_asc_window())).alias(
            "gap_days"
        ),
        avg("qty")
        .over(date_asc_window().rowsBetween(-ROLLING_ROWS, -1))
        .alias("qty_before"),
        avg("qty")
        .over(date_asc_window().rowsBetween(0, ROLLING_ROWS - 1))
        .alias("qty_after"),
    )
    return changes.filter(F.abs("price_change") > threshold + TOLERANCE)


def fill_calendar(panel: DataFrame) -> DataFrame:
    """Fill date gaps in each series with zero-quantity rows and add the rolling mean quantity over seven calendar days.

    Each observed row is exploded into the missing dates after it and carries its past week's sales as lag columns,
    so the much larger gap-filled table is never sorted or shuffled.
    """
    day = unix_date("sale_date")
    lags = range(1, DAYS_PER_WEEK)
    sale_days = panel.select(
        *SERIES_DAY_KEYS,
        "qty",
        "price",
        coalesce(lead(day).over(date_asc_window()) - day - 1, lit(0)).alias(
            "idle_days"
        ),
        (day - first(day).over(date_asc_window())).alias("series_age"),
        *[
            F.lag("qty", lag).over(date_asc_window()).alias(f"qty_{lag}")
            for lag in lags
        ],
        *[
            (day - F.lag(day, lag).over(date_asc_window())).alias(f"days_{lag}")
            for lag in lags
        ],
    )
    offset = col("days_since_sale")
    past_week = [
        (lit(0), col("qty")),
        *[(col(f"days_{lag}"), col(f"qty_{lag}")) for lag in lags],
    ]
    week_qty = sum(
        when(offset + days_ago < DAYS_PER_WEEK, qty.cast("double")).otherwise(0.0)
        for days_ago, qty in past_week
    )
    return sale_days.withColumn(
        "days_since_sale", explode(sequence(lit(0), "idle_days"))
    ).select(
        *SERIES_KEYS,
        date_add("sale_date", offset).alias("sale_date"),
        (offset == 0).alias("observed"),
        when(offset == 0, col("qty")).otherwise(0).alias("qty"),
        "price",
        "days_since_sale",
        (week_qty / least(col("series_age") + offset + 1, lit(DAYS_PER_WEEK))).alias(
            "qty_7_days"
        ),
    )
