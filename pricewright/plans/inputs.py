"""Shared job inputs, derived from one directory of input tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.features import drop_incomplete_rows
from pricewright.models.storage import ModelRegistry
from pricewright.models.trees import TreeTableModel
from pricewright.operators import cleaning, markets
from pricewright.operators.holdout import TimeSplit, split_by_time
from pricewright.operators.panel import (
    HIGH_CARDINALITY_COLUMNS,
    aggregate_daily_sales,
    build_panel_from_days,
    build_panel_in_partitions,
    repartition_by_product,
)
from pricewright.operators.pricing import build_contexts_from_days, with_profit_curve
from pricewright.session import get_shuffle_partitions, clone_session_for_size
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import files
from pricewright.sources.formats import write_parquet
from pricewright.sources.scratch import materialize, new_scratch_path
from pricewright.sources.tables import read_input, read_lines, table_path


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of named Parquet tables, using shared settings. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def saved_model(self) -> TreeTableModel:
        return TreeTableModel.load(self.spark, self.path("demand_trees"))

    def model_registry(self, registry_dir: str) -> ModelRegistry:
        """Open the registry in ``registry_dir``, seeding it with the saved model if it has no active model."""
        registry = ModelRegistry(self.spark, registry_dir)
        if registry.current is None:
            self.saved_model().save(registry.path("saved"))
            registry.record("saved", None)
        return registry

    def lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("invoice_lines"))

    def sales(self) -> DataFrame:
        return cleaning.sales(self.lines(), self.settings)

    def market_sales(self) -> DataFrame:
        """Return sales with the ``country_top`` market column."""
        return markets.with_markets(self.sales(), self.settings.top_countries)

    def days(self) -> DataFrame:
        return aggregate_daily_sales(self.market_sales())

    def panel(self) -> DataFrame:
        """Return the panel without materializing it, for jobs that scan it once."""
        return build_panel_from_days(self.days(), self.settings)

    def split(self, *columns: str) -> TimeSplit:
        """Split the panel by time, optionally selecting only ``columns``.

        The panel is materialized first because the split depends on its latest date.
        """
        return split_by_time(
            materialize(self.panel().select(*columns or "*")), self.settings
        )

    def _sized(self) -> "Inputs":
        return replace(
            self,
            spark=clone_session_for_size(
                self.spark,
                files.get_total_bytes(self.spark, self.path("invoice_lines")),
            ),
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        path = new_scratch_path(self.spark)
        write_parquet(df, path, HIGH_CARDINALITY_COLUMNS)
        return self.spark.read.schema(df.schema).parquet(path)

    def stored_panel(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the panel and materialize it. Shuffle partitions scale with the invoice data size."""
        return self._stored(transform(self._sized().panel()))

    def training_split(self) -> TimeSplit:
        """Return the train/holdout split of the panel rows with no missing target or features."""
        sized_inputs = self._sized()
        # Set an explicit count for large tables, or Spark would coalesce the size-bounded partitions.
        num_partitions = (
            None
            if sized_inputs.spark is self.spark
            else get_shuffle_partitions(sized_inputs.spark)
        )
        panel = build_panel_in_partitions(
            repartition_by_product(sized_inputs.days(), num_partitions), self.settings
        )
        return split_by_time(self._stored(drop_incomplete_rows(panel)), self.settings)

    def contexts(self) -> DataFrame:
        return build_contexts_from_days(self.days(), self.settings)

    def curves(self) -> DataFrame:
        """Compute each series' profit curve with the saved model."""
        return with_profit_curve(self.contexts(), self.saved_model(), self.settings)
