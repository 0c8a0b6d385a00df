"""Estimate counterfactual profit at the recommended prices from observed sales, independently of the pricing model.

Daily prices are endogenous: large orders get discounts, and prices are seasonal. Elasticity is therefore estimated net
of product and week fixed effects, using the product's price in its other markets that week as an instrument, which no
single order can affect. This assumes that company-wide price changes are not timed to the product's own demand, and
that elasticity is constant over the prices compared.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from pricewright.functions.numeric import TOLERANCE, safe_divide, sum_or_zero
from pricewright.models.base import DemandModel
from pricewright.operators.backtest import predict_at_price
from pricewright.operators.elasticity import remove_fixed_effects
from pricewright.operators.history import flag_price_outliers
from pricewright.sources.scratch import materialize

Z_95 = 1.96
# Weak-instrument threshold: below this first-stage F-statistic, the IV slope is about as biased as the OLS slope.
MIN_FIRST_STAGE_F = 10
# Added to both stages' squared residuals, so that a chance fit on a small sample does not understate the variance.
PRIOR_PRICE_NOISE = 0.01
PRIOR_DEMAND_NOISE = 1.0


class Elasticities(NamedTuple):
    """Per-product elasticities and a pooled fallback for unseen products, which is None if no slope is identified."""

    products: DataFrame
    pooled: float | None
    pooled_error: float | None


def _estimate_product_slopes(train: DataFrame) -> DataFrame:
    """Return each product's observed price range and its instrumental-variable (IV) slope and variance."""
    inliers = flag_price_outliers(train).filter(col("side").isNull())
    columns = [
        "stock_code",
        "country_top",
        "sale_date",
        "price",
        "log_price",
        log("qty").alias("log_qty"),
    ]
    residuals = remove_fixed_effects(materialize(inliers.select(*columns).dropna()))

    price, qty = col("net_price"), col("net_qty")
    week_window = Window.partitionBy("stock_code", "week")
    market_window = Window.partitionBy("stock_code", "week", "country_top")
    other_markets_mean = try_divide(
        F.sum(price).over(week_window) - F.sum(price).over(market_window),
        count("*").over(week_window) - count("*").over(market_window),
    )
    instrument = col("price_elsewhere")
    price_with_instrument = when(instrument.isNotNull(), price)
    moments = (
        residuals.withColumn("price_elsewhere", other_markets_mean)
        .groupBy("stock_code")
        .agg(
            F.min("price").alias("lowest_seen"),
            F.max("price").alias("highest_seen"),
            count(instrument).alias("n"),
            regr_sxx(price, instrument).alias("szz"),
            regr_sxy(price, instrument).alias("szx"),
            regr_sxy(qty, instrument).alias("szy"),
            regr_sxx(qty, price_with_instrument).alias("sxx"),
            regr_sxy(qty, price_with_instrument).alias("sxy"),
            regr_syy(qty, price_with_instrument).alias("syy"),
        )
    )
    n, szz, szx, szy, sxx, sxy, syy = map(
        col, ["n", "szz", "szx", "szy", "sxx", "sxy", "syy"]
    )
    is_strong_instrument = (n - 2) * szx * szx >= MIN_FIRST_STAGE_F * (
        szz * (sxx + PRIOR_PRICE_NOISE) - szx * szx
    )
    slope = when((szx > TOLERANCE) & is_strong_instrument, szy / szx)
    residual_variance = try_divide(
        syy - 2 * slope * sxy + slope * slope * sxx + PRIOR_DEMAND_NOISE, n - 1
    )
    variance = F.abs(try_divide(residual_variance * szz, szx * szx)) + TOLERANCE
    return moments.select(
        "stock_code",
        "lowest_seen",
        "highest_seen",
        slope.alias("slope"),
        variance.alias("variance"),
    )


def estimate_elasticities(train: DataFrame) -> Elasticities:
    """Estimate each product's ``elasticity``, with its standard error and observed price range.

    Each slope is shrunk towards the pooled mean according to its variance (a DerSimonian-Laird random-effects model).
    Products without a slope get the pooled mean. If no product has a slope, all elasticities are null.
    """
    estimates = materialize(_estimate_product_slopes(train))
    slope = col("slope")
    variance = col("variance")
    weight = 1 / variance
    cochran_q = F.sum(weight * slope * slope) - F.pow(F.sum(weight * slope), 2) / F.sum(
        weight
    )
    scale = F.sum(weight) - F.sum(weight * weight) / F.sum(weight)
    raw_tau_squared = when(
        count(slope) > 1, try_divide(cochran_q - (count(slope) - 1), scale)
    )
    tau_squared = estimates.agg(greatest(raw_tau_squared, lit(0.0))).collect()[0][0]

    weight = 1 / (variance + tau_squared)
    mean, mean_variance = estimates.agg(
        F.sum(weight * slope) / F.sum(weight), 1 / F.sum(weight)
    ).collect()[0]
    reliability = coalesce(tau_squared * weight, lit(0.0))
    products = estimates.select(
        "stock_code",
        "lowest_seen",
        "highest_seen",
        (coalesce(reliability * slope, lit(0.0)) + (1 - reliability) * lit(mean)).alias(
            "elasticity"
        ),
        sqrt(
            (1 - reliability) * tau_squared
            + F.pow(1 - reliability, 2) * lit(mean_variance)
        ).alias("elasticity_error"),
    )
    return Elasticities(
        products, mean, mean_variance and (tau_squared + mean_variance) ** 0.5
    )


def estimated_uplift(
    priced: DataFrame, elasticities: Elasticities, model: DemandModel
) -> DataFrame:
    """Compare realised holdout profit per market with estimated and model-predicted profit at the recommended prices.

    Each observed quantity is rescaled to the recommended price using the product's elasticity, or the pooled one for a
    new product. The low and high bounds shift all elasticities by 1.96 standard errors at once. Estimates for
    ``rows_beyond_evidence`` are extrapolations, so ``profit_within_evidence`` reports the profit with each price
    clipped to the product's observed range. Estimates are null if no elasticity is available.
    """
    price = col("price")
    cost = col("unit_cost_assumed")
    target_price = coalesce("recommended_price", "price")
    pooled = {
        "elasticity": elasticities.pooled,
        "elasticity_error": elasticities.pooled_error,
    }
    rows = priced.join(elasticities.products, "stock_code", "left")
    rows = rows.withColumns(
        {name: coalesce(name, lit(value)) for name, value in pooled.items()}
    )
    is_new = col("lowest_seen").isNull()
    clipped_price = when(is_new, price).otherwise(
        least(greatest(target_price, "lowest_seen"), "highest_seen")
    )

    def estimate_profit(new_price: Column, z_score: float = 0.0) -> Column:
        # Cap elasticity at zero so that a noisy estimate cannot make demand rise with price.
        shifted = col("elasticity") + z_score * col("elasticity_error")
        capped_elasticity = when(shifted > 0, 0.0).otherwise(shifted)
        return (
            (new_price - cost)
            * col("qty")
            * F.pow(try_divide(new_price, price), capped_elasticity)
        )

    realised = sum_or_zero((price - cost) * col("qty"))
    estimated = F.sum(estimate_profit(target_price))
    return (
        predict_at_price(rows, model, target_price, "model_qty", "model_profit")
        .groupBy("country_top")
        .agg(
            count("*").alias("holdout_rows"),
            count_if(is_new).alias("rows_of_new_products"),
            count_if(clipped_price != target_price).alias("rows_beyond_evidence"),
            avg("elasticity").alias("mean_elasticity"),
            realised.alias("realised_profit"),
            sum_or_zero("model_profit").alias("model_profit"),
            estimated.alias("estimated_profit"),
            F.sum(
                least(
                    estimate_profit(target_price, -Z_95),
                    estimate_profit(target_price, Z_95),
                )
            ).alias("estimated_profit_low"),
            F.sum(
                greatest(
                    estimate_profit(target_price, -Z_95),
                    estimate_profit(target_price, Z_95),
                )
            ).alias("estimated_profit_high"),
            (estimated - realised).alias("estimated_uplift"),
            (safe_divide(estimated, realised) - 1).alias("estimated_uplift_ratio"),
            F.sum(estimate_profit(clipped_price)).alias("profit_within_evidence"),
        )
    )
