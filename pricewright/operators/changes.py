"""Change detection and incremental merges for stored results."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from pricewright import schemas
from pricewright.functions.numeric import TOLERANCE
from pricewright.operators.holdout import date_literal
from pricewright.operators.panel import sum_measures
from pricewright.schemas import COUNTRY_DAY_KEYS, SERIES_KEYS, SERIES_DAY_KEYS


def to_totals_schema(sales: DataFrame) -> DataFrame:
    """Project sales lines onto the daily totals schema so that the two can be unioned."""
    loaded_at = col("loaded_at")
    with_load_times = sales.withColumns(
        {"first_loaded_at": loaded_at, "last_loaded_at": loaded_at}
    )
    return with_load_times.select(*schemas.DAILY_TOTALS.names)


def aggregate_daily_totals(df: DataFrame) -> DataFrame:
    """Aggregate totals per product, country and day. Undated sales are kept because they count in country rankings."""
    return df.groupBy(*COUNTRY_DAY_KEYS).agg(
        *sum_measures(),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def add_daily_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return aggregate_daily_totals(stored.unionByName(incoming))


def diff_panels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return inserted and updated rows with their new values, and deleted rows with their old values."""
    value_columns = [
        name for name in schemas.PANEL.names if name not in SERIES_DAY_KEYS
    ]
    before, after = col("before"), col("after")
    joined = old.select(*SERIES_DAY_KEYS, struct(*value_columns).alias("before")).join(
        new.select(*SERIES_DAY_KEYS, struct(*value_columns).alias("after")),
        SERIES_DAY_KEYS,
        "full",
    )
    differences = [
        coalesce(
            F.abs(before[name] - after[name]) > TOLERANCE,
            ~before[name].eqNullSafe(after[name]),
        )
        for name in value_columns
    ]
    action = when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    classified = joined.withColumn(
        "merge_action", action.when(reduce(or_, differences), "updated")
    )
    changes = classified.filter(col("merge_action").isNotNull()).withColumn(
        "shown", coalesce(after, before)
    )
    return changes.select(*SERIES_DAY_KEYS, "shown.*", "merge_action")


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from ``diff_panels`` to the stored panel.

    Rows dated before the earliest update or delete are unaffected, so they bypass the join and its shuffle.
    """
    action = col("merge_action")
    earliest_date = (
        changes.filter(action != "inserted").agg(F.min("sale_date")).first()[0]
    )
    if earliest_date:
        in_affected_range = col("sale_date") >= date_literal(earliest_date)
        stored = stored.filter(~in_affected_range).unionByName(
            stored.filter(in_affected_range).join(changes, SERIES_DAY_KEYS, "left_anti")
        )
    return stored.unionByName(changes.filter(action != "deleted").drop("merge_action"))


def upsert_prices(stored: DataFrame, run: DataFrame) -> DataFrame:
    """Upsert a pricing run into the price book, recording each series' previous price and merge action.

    Series missing from the run are kept as 'retired', with their last known price.
    """
    previous = col("stored_price")
    current = col("recommended_price")
    existing = stored.select(
        *SERIES_KEYS, col("recommended_price").alias("stored_price"), "previous_price"
    )
    joined = existing.join(
        run.select(*SERIES_KEYS, "recommended_price", "predicted_profit"),
        SERIES_KEYS,
        "full",
    )
    action = (
        when(current.isNull(), "retired")
        .when(previous.isNull(), "inserted")
        .when(F.abs(current - previous) > TOLERANCE, "repriced")
        .otherwise("same_price")
    )
    last_price = coalesce(previous, when(current.isNull(), col("previous_price")))
    return joined.select(
        *SERIES_KEYS,
        last_price.alias("previous_price"),
        current,
        "predicted_profit",
        action.alias("merge_action"),
    )
