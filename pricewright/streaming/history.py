"""Persisted sales history used to rebuild panels and prices incrementally."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricewright import schemas
from pricewright.operators.holdout import date_literal
from pricewright.operators.markets import (
    bucket_countries,
    count_lines_by_country,
    get_top_countries,
)
from pricewright.operators.panel import aggregate_daily_sales, repartition_by_product
from pricewright.session import compute_partition_count
from pricewright.settings import Settings
from pricewright.sources.versioned import VersionedTable, bucket_by_product

COUNTRY_LINES = schemas.record(country=schemas.TEXT, line_count=schemas.LONG)


@dataclass(frozen=True)
class RebuildScope:
    """The daily sales needed to rebuild everything that a load can affect.

    ``days`` holds the full history of the ``products`` in the load, partitioned by product into ``tasks`` partitions.
    If the load changes the set of market countries, ``days`` holds all sales and ``products`` is None (full rebuild).
    """

    days: DataFrame
    products: DataFrame | None
    tasks: int

    @property
    def is_large(self) -> bool:
        """Whether results should be written with their current partitioning instead of shuffled into fewer files."""
        return self.tasks > 1

    def covered(self, table: VersionedTable) -> DataFrame:
        """Return the rows of ``table`` that this rebuild replaces, reading only the affected buckets."""
        df = table.read(parts_of=self.products)
        return (
            df
            if self.products is None
            else df.join(self.products, "stock_code", "left_semi")
        )

    def recent(self, panel: DataFrame) -> DataFrame:
        """Drop panel rows before the load's earliest sale date, as they cannot change and need not be joined."""
        if self.products is None:
            return panel
        return panel.filter(
            col("sale_date")
            >= date_literal(self.products.agg(F.min("first_changed")).first()[0])
        )

    def reachable(self, panel: DataFrame, modelled: DataFrame) -> DataFrame:
        """Return the panel rows that the load can affect.

        Features use only past data, so a product already in ``modelled`` is unchanged before its earliest new sale.
        """
        if self.products is None:
            return panel
        flagged_df = self.products.join(
            modelled.select("stock_code", lit(True).alias("known")),
            "stock_code",
            "left",
        )
        is_affected = col("known").isNull() | (col("sale_date") >= col("first_changed"))
        return (
            panel.join(flagged_df, "stock_code")
            .filter(is_affected)
            .select(*panel.columns)
        )

    def store(self, table: VersionedTable, load_id: str, rebuilt_df: DataFrame) -> None:
        """Replace the in-scope rows of ``table`` with ``rebuilt_df``, rewriting only the affected buckets."""

        def replace_products(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return stored.join(self.products, "stock_code", "left_anti").unionByName(
                incoming
            )

        if self.products is None:
            table.replace(load_id, rebuilt_df)
        else:
            table.merge(load_id, rebuilt_df, replace_products, touching=self.products)


def _merge_country_line_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return count_lines_by_country(
        stored.unionByName(incoming.select(*COUNTRY_LINES.names))
    )


class SalesHistory:
    """Stores daily totals by country, which stay valid when markets change, and line counts for ranking countries.

    Totals are appended to product buckets and aggregated on read, so a load never rewrites history.

    Call ``add`` only after all results derived from the load's rebuild scope have been written. A load that fails
    before then leaves the history unchanged, so a retry computes the same scope.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.top_countries = settings.top_countries
        layout = bucket_by_product(settings.state_buckets)
        self.totals = VersionedTable(
            spark, f"{folder}/daily_totals", schemas.DAILY_TOTALS, layout
        )
        self.countries = VersionedTable(spark, f"{folder}/country_lines", COUNTRY_LINES)

    def has_load(self, load_id: str) -> bool:
        return self.totals.has_load(load_id)

    def add(self, load_id: str, batch_df: DataFrame) -> None:
        self.countries.merge(load_id, batch_df, _merge_country_line_counts)
        self.totals.append(
            load_id,
            batch_df,
            placed=compute_partition_count(batch_df.sparkSession, batch_df.count()) > 1,
        )

    def revision(self, batch_df: DataFrame) -> RebuildScope:
        """Compute the rebuild scope for a load that has not yet been added to the history."""
        country_counts = self.countries.read()
        products = None
        markets = get_top_countries(
            _merge_country_line_counts(country_counts, batch_df), self.top_countries
        )
        if self.totals.last_load and set(markets) == set(
            get_top_countries(country_counts, self.top_countries)
        ):
            products = batch_df.groupBy("stock_code").agg(
                F.min("sale_date").alias("first_changed")
            )
        totals = self.totals.read(parts_of=products).unionByName(batch_df)
        num_partitions = compute_partition_count(batch_df.sparkSession, totals.count())
        # The product filter, daily aggregation and all windows reuse one shuffle. A semi join would be pushed below it.
        partitioned_df = repartition_by_product(
            bucket_countries(totals, markets), num_partitions
        )
        if products is not None:
            partitioned_df = partitioned_df.join(
                products.select("stock_code"), "stock_code"
            )
        return RebuildScope(
            aggregate_daily_sales(partitioned_df), products, num_partitions
        )
