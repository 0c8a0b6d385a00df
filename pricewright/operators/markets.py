"""Market bucketing: each top country by line count is its own market, and the rest are grouped as 'Other'."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, when

from pricewright.operators.ordering import OrderedRows

OTHER_MARKET = "Other"


def count_lines_by_country(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country").agg(F.sum("line_count").alias("line_count"))


def top_countries(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` countries by line count, including undated lines. Ties are broken by name."""
    return (
        count_lines_by_country(sales)
        .orderBy(desc("line_count"), "country")
        .limit(top_n)
    )


def get_top_countries(sales: DataFrame, top_n: int) -> list[str]:
    """Collect the names of the top countries, largest first. This scans ``sales`` once."""
    return [row.country for row in top_countries(sales, top_n).collect()]


def bucket_countries(df: DataFrame, markets: Sequence[str]) -> DataFrame:
    """Add ``country_top``: the row's country if it is one of ``markets``, else 'Other'. No join is needed."""
    country = col("country")
    return df.withColumn(
        "country_top",
        when(country.isin(list(markets)), country).otherwise(OTHER_MARKET),
    )


def with_markets(sales: DataFrame, top_n: int) -> DataFrame:
    """Add ``country_top`` using the ``top_n`` countries in ``sales``."""
    return bucket_countries(sales, get_top_countries(sales, top_n))


def rank_countries(sales: DataFrame, top_n: int) -> DataFrame:
    """Rank all countries by line count and add each one's market and that market's total line count."""
    ordered = OrderedRows.by(
        count_lines_by_country(sales), desc("line_count"), "country"
    )
    ranked = ordered.accumulate({"line_rank": lit(1)}).rows.withColumn(
        "country_top",
        when(col("line_rank") <= top_n, col("country")).otherwise(OTHER_MARKET),
    )
    market_lines = ranked.groupBy("country_top").agg(
        F.sum("line_count").alias("market_lines")
    )
    # The totals are small enough to broadcast: one row per market.
    return ranked.join(broadcast(market_lines), "country_top").select(
        "country",
        "line_count",
        col("line_rank").cast("int"),
        "country_top",
        "market_lines",
    )
