"""A persisted panel that is updated incrementally from new and late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright import schemas
from pricewright.operators.changes import apply_changes, diff_panels
from pricewright.operators.panel import build_panel_from_days, sku_price_stats
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.versioned import PartitionLayout
from pricewright.streaming.history import RebuildScope, SalesHistory
from pricewright.streaming.live import LiveResult

PANEL_CHANGES = schemas.record(schemas.PANEL, merge_action=schemas.TEXT)


class LivePanel(LiveResult):
    """Incrementally maintains the panel and its product statistics so that they always match a full rebuild.

    ``changes`` holds the rows that the latest load inserted, updated or deleted; it is empty after the initial load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.history = SalesHistory(spark, folder, settings)
        self.panel = self.table("panel", schemas.PANEL)
        self.sku_stats = self.table("sku_stats", schemas.SKU_STATS)
        self.changes = self.table("changes", PANEL_CHANGES, PartitionLayout())

    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        if self.history.has_load(load_id):
            return
        scope = self.history.revision(batch_df)
        rebuilt_panel = build_panel_from_days(scope.days, self.settings, scope.tasks)
        if self.history.totals.last_load:
            modelled_products = scope.covered(self.sku_stats)
            stored_panel = scope.recent(scope.covered(self.panel))
            old_df, new_df = (
                scope.reachable(panel, modelled_products)
                for panel in (stored_panel, rebuilt_panel)
            )
            self.changes.replace(load_id, diff_panels(old_df, new_df))
            changes = self.changes.read()
            updates_and_deletes = changes.filter(col("merge_action") != "inserted")
            self.panel.merge(
                load_id,
                changes,
                apply_changes,
                touching=updates_and_deletes,
                placed=scope.is_large,
            )
        else:
            self.panel.replace(load_id, rebuilt_panel, placed=scope.is_large)
        scope.store(self.sku_stats, load_id, sku_price_stats(scope.covered(self.panel)))
        self.follow(load_id, scope)
        self.history.add(load_id, batch_df)

    def follow(self, load_id: str, scope: RebuildScope) -> None:
        """Hook for subclasses to update tables downstream of the panel before the load is marked complete."""

    def read(self) -> DataFrame:
        return self.panel.read()
