"""Price elasticity estimation using log-log least squares regression."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from pricewright.functions.dates import week_start
from pricewright.functions.numeric import TOLERANCE
from pricewright.schemas import SERIES_KEYS

WEEK_LINKS_SCHEMA = "country_top string, week int, other_week int, weight double"
WEEK_EFFECTS_SCHEMA = (
    "country_top string, week int, price_effect double, qty_effect double"
)
SINGULARITY_TOLERANCE = 1e-12


def estimate_product_elasticities(panel: DataFrame) -> DataFrame:
    """Fit a log-log demand regression per product, with R-squared and standard error (nulls if price is constant)."""
    moments = panel.groupBy("stock_code").agg(
        count("*").alias("observations"),
        avg("log_price").alias("mean_x"),
        avg("log_qty").alias("mean_y"),
        regr_sxx("log_qty", "log_price").alias("sxx"),
        regr_sxy("log_qty", "log_price").alias("sxy"),
        regr_syy("log_qty", "log_price").alias("syy"),
        (F.max("log_price") - F.min("log_price") >= TOLERANCE).alias("price_varies"),
        (F.max("qty") > F.min("qty")).alias("qty_varies"),
    )
    slope = when(col("price_varies"), try_divide("sxy", "sxx"))
    explained_ss = slope * col("sxy")
    residual_ss = when(explained_ss > col("syy"), 0.0).otherwise(
        col("syy") - explained_ss
    )
    return moments.select(
        "stock_code",
        "observations",
        slope.alias("elasticity"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        when(col("qty_varies"), try_divide(explained_ss, "syy")).alias("r_squared"),
        sqrt(try_divide(residual_ss, (col("observations") - 2) * col("sxx"))).alias(
            "std_error"
        ),
    )


def _demean_by_series(value: Column) -> Column:
    return value - avg(value).over(Window.partitionBy(*SERIES_KEYS))


def _compute_week_links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum week co-occurrence weights over a partition's series, using one matrix product per batch and market."""
    links: dict[str, pd.DataFrame] = {}
    for batch in batches:
        for market, series in batch.groupby("country_top")["weeks"]:
            sizes = series.map(len).to_numpy()
            weeks, col_indices = np.unique(
                np.concatenate(series.to_list()), return_inverse=True
            )
            counts = np.zeros((len(series), len(weeks)))
            np.add.at(
                counts, (np.repeat(np.arange(len(series)), sizes), col_indices), 1
            )
            weights = pd.DataFrame(counts.T @ (counts / sizes[:, None]), weeks, weeks)
            links[market] = (
                weights.add(links[market], fill_value=0) if market in links else weights
            )
    for market, weights in links.items():
        row_indices, col_indices = np.nonzero(np.triu(weights.to_numpy() > 0, 1))
        weeks = {
            "week": weights.index[row_indices],
            "other_week": weights.columns[col_indices],
        }
        yield pd.DataFrame(
            {
                "country_top": market,
                **weeks,
                "weight": weights.to_numpy()[row_indices, col_indices],
            }
        )


def _solve_week_effects(totals: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one market's week fixed effects, with one equation per calendar week."""
    weeks = pd.Index(totals["week"])
    weights = np.zeros((len(weeks), len(weeks)))
    weights[
        weeks.get_indexer(links["week"]), weeks.get_indexer(links["other_week"])
    ] = links["weight"]
    weights = weights + weights.T
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.linalg.lstsq(
        laplacian,
        totals[["price_total", "qty_total"]].to_numpy(),
        rcond=SINGULARITY_TOLERANCE,
    )[0]
    return totals[["country_top", "week"]].assign(
        price_effect=effects[:, 0], qty_effect=effects[:, 1]
    )


def remove_fixed_effects(panel: DataFrame) -> DataFrame:
    """Remove each market's product and week fixed effects from log price and log quantity.

    Adds ``week`` and the residuals ``net_price`` and ``net_qty``. Demeaning by series absorbs any number of product
    effects, leaving one small linear system per market for the week effects, so the result is exact and needs no
    iteration. The panel is scanned three times and should be materialized.
    """
    df = panel.withColumn("week", unix_date(week_start("sale_date")))
    series_weeks = (
        df.groupBy(*SERIES_KEYS)
        .agg(collect_list("week").alias("weeks"))
        .drop("stock_code")
    )
    links = (
        series_weeks.mapInPandas(_compute_week_links, WEEK_LINKS_SCHEMA)
        .groupBy("country_top", "week", "other_week")
        .agg(F.sum("weight").alias("weight"))
    )
    demeaned = df.withColumns(
        {name: _demean_by_series(col(name)) for name in ("log_price", "log_qty")}
    )
    totals = demeaned.groupBy("country_top", "week").agg(
        F.sum("log_price").alias("price_total"), F.sum("log_qty").alias("qty_total")
    )
    by_market = totals.groupBy("country_top").cogroup(links.groupBy("country_top"))
    effects = by_market.applyInPandas(_solve_week_effects, WEEK_EFFECTS_SCHEMA)

    residuals = {
        "net_price": _demean_by_series(col("log_price") - col("price_effect")),
        "net_qty": _demean_by_series(col("log_qty") - col("qty_effect")),
    }
    # The effects are small enough to broadcast: one row per market and calendar week.
    return (
        df.join(broadcast(effects), ["country_top", "week"])
        .withColumns(residuals)
        .drop("price_effect", "qty_effect")
    )


def estimate_market_elasticities(panel: DataFrame) -> DataFrame:
    """Estimate elasticity per market with product and week fixed effects; null if they absorb all price variation."""
    price, qty = col("net_price"), col("net_qty")
    series_moments = (
        remove_fixed_effects(panel)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("rows"),
            F.sum(price * price).alias("sxx"),
            F.sum(price * qty).alias("sxy"),
            F.sum(qty * qty).alias("syy"),
        )
    )
    slope = when(F.sum("sxx") >= TOLERANCE, try_divide(F.sum("sxy"), F.sum("sxx")))
    residual_ss = greatest(
        F.sum("syy") - coalesce(slope * F.sum("sxy"), lit(0.0)), lit(0.0)
    )
    fits = series_moments.groupBy("country_top").agg(
        F.sum("rows").alias("observations"),
        count("*").alias("skus"),
        slope.alias("elasticity"),
        sqrt(residual_ss / F.sum("rows")).alias("rmse"),
    )
    week_counts = panel.groupBy("country_top").agg(
        count_distinct(week_start("sale_date")).alias("weeks")
    )
    return fits.join(week_counts, "country_top").select(
        "country_top", "observations", "skus", "weeks", "elasticity", "rmse"
    )
