"""Numeric expressions with consistent handling of NaN, infinity and floating-point tolerance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expm1, greatest, lit, log, try_divide, when

# Absolute tolerance for comparing prices, quantities and profits, so results do not depend on summation order.
TOLERANCE = 1e-9
# Lower bound applied before taking a logarithm, to handle zero and negative prices.
PRICE_EPSILON = 1e-6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above every number, so it passes any lower-bound check."""
    return when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column, least: float = 0.0) -> Column:
    """Return the quotient if the denominator is greater than ``least``, otherwise null."""
    return when(denominator > least, try_divide(numerator, denominator))


def log_price(price: Column) -> Column:
    """Return the log-price feature for demand models, flooring the price at ``PRICE_EPSILON`` and preserving nulls."""
    return log(when(price < PRICE_EPSILON, PRICE_EPSILON).otherwise(price))


def log_demand_to_units(log_demand: Column) -> Column:
    """Convert a prediction of ln(1 + units) to units, clipped at zero."""
    return greatest(expm1(log_demand), lit(0.0))
