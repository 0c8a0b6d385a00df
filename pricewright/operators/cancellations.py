"""Match cancellations to their original sales, which still count as demand after cleaning."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, greatest, lit, when

from pricewright.operators import cleaning
from pricewright.operators.skew import key_sketch, salted_join
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import materialize

PURCHASE_KEYS = ["customer_id", "stock_code", "unit_price"]
MEASURES = ["sold_qty", "cancellations", "cancelled_qty"]


def _sum_measures(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*PURCHASE_KEYS, *keys).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )


def _merge_into_latest_sale(events: DataFrame, scope: Column) -> DataFrame:
    """Merge each event into the latest sale at or before it within its scope.

    Events before the scope's first sale are merged into one row with the earliest timestamp. A sale is ``closed`` if
    another sale follows it within the scope, meaning that no event outside the scope can match it.
    """
    scope_window = Window.partitionBy(*PURCHASE_KEYS, "scope")
    running_window = scope_window.orderBy("invoice_date")
    last_sold_at = F.max(when(col("sold_qty").isNotNull(), col("invoice_date")))
    match_columns = {
        "invoice_date": coalesce(
            last_sold_at.over(running_window),
            first("invoice_date").over(running_window),
        ),
        "closed": last_sold_at.over(running_window) < last_sold_at.over(scope_window),
    }
    return _sum_measures(
        events.withColumn("scope", scope).withColumns(match_columns),
        "scope",
        *match_columns
    )


def match_cancellations(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of that item and price, one row per cancelled sale.

    The data may be heavily skewed towards one customer, so events are matched within each day first. Only each day's
    last sale and unmatched cancellations are then matched across days. The input is scanned twice: once for the
    cancellations and hot keys, and once for the sales.
    """
    complete_lines = cleaning.standardize_keys(
        lines.dropna(subset=["customer_id", "invoice_date", "unit_price"])
    )
    projected = complete_lines.select(
        *PURCHASE_KEYS, "invoice_date", "invoice_no", "quantity"
    )
    observation = Observation()
    cancellation_lines = projected.observe(
        observation, key_sketch(PURCHASE_KEYS)
    ).filter(cleaning.is_cancellation() & (col("quantity") != 0))
    measures = [lit(1).alias("cancellations"), F.abs("quantity").alias("cancelled_qty")]
    cancellations = materialize(
        cancellation_lines.select(*PURCHASE_KEYS, "invoice_date", *measures)
    )
    sales = cleaning.clean_sales_lines(complete_lines, settings).selectExpr(
        *PURCHASE_KEYS, "invoice_date", "quantity AS sold_qty"
    )
    cancelled_keys = cancellations.select(*PURCHASE_KEYS).distinct()
    candidate_sales = salted_join(
        sales,
        cancelled_keys,
        PURCHASE_KEYS,
        "left_semi",
        sketch=observation.get["sketch"],
    )
    events = _sum_measures(
        candidate_sales.unionByName(cancellations, allowMissingColumns=True),
        "invoice_date",
    )

    daily = _merge_into_latest_sale(events, col("invoice_date").cast("date"))
    matched = _merge_into_latest_sale(daily, when(col("closed"), col("invoice_date")))
    net_qty = greatest(col("sold_qty") - col("cancelled_qty"), lit(0)).alias("net_qty")
    return matched.dropna(subset=MEASURES).select(
        *PURCHASE_KEYS, "invoice_date", *MEASURES, net_qty
    )
