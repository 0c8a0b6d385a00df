"""Incrementally updated price recommendations, using either a fixed model or one that is retrained on drift."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pricewright import schemas
from pricewright.functions.numeric import sum_or_zero
from pricewright.models.base import DemandModel
from pricewright.models.evaluation import mae, rolling_mean_prediction
from pricewright.models.features import drop_incomplete_rows
from pricewright.models.storage import ModelRegistry, evaluate_and_save
from pricewright.models.training import fit_demand_model
from pricewright.operators.holdout import TimeSplit, split_by_time
from pricewright.operators.panel import get_latest_context
from pricewright.operators.pricing import (
    attach_sku_stats,
    build_contexts_from_days,
    recommend,
)
from pricewright.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, record
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.formats import create_local_dataframe
from pricewright.sources.versioned import PartitionLayout, VersionedTable
from pricewright.streaming.history import RebuildScope, SalesHistory
from pricewright.streaming.live import LiveResult
from pricewright.streaming.panel import LivePanel

DAILY_ERRORS = record(
    bucket=TEXT, sale_date=DATE, rows=LONG, model=DOUBLE, rolling=DOUBLE
)
DRIFT_LOG = record(
    load=TEXT,
    cutoff_date=DATE,
    monitored_rows=LONG,
    monitored_model=TEXT,
    monitored_mae=DOUBLE,
    accepted_mae=DOUBLE,
    rolling_mae=DOUBLE,
    drifted=BOOLEAN,
    challenger_mae=DOUBLE,
    promoted=BOOLEAN,
    serving_model=TEXT,
)


class LivePrices(LiveResult):
    """Publishes a complete recommendations table after each load, repricing only the affected products."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DemandModel,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.model = model
        self.history = SalesHistory(spark, folder, settings)
        self.recommendations = self.table("recommendations", schemas.RECOMMENDATIONS)

    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        if self.history.has_load(load_id):
            return
        scope = self.history.revision(batch_df)
        contexts = build_contexts_from_days(
            scope.days, self.settings, tasks=scope.tasks
        )
        scope.store(
            self.recommendations,
            load_id,
            recommend(contexts, self.model, self.settings),
        )
        self.history.add(load_id, batch_df)

    def read(self) -> DataFrame:
        return self.recommendations.read()


@dataclass(frozen=True)
class DriftPolicy:
    """Drift thresholds for a model's MAE, relative to its last accepted MAE and to the rolling mean baseline."""

    max_growth: float = 1.1
    max_share_of_rolling: float = 0.9

    def has_drifted(self, metrics: Row, accepted_mae: float | None) -> bool | None:
        """Return whether the model's MAE exceeds either drift threshold, or None if there are no rows to evaluate."""
        if not metrics.rows:
            return None
        has_degraded = (
            accepted_mae is not None and metrics.model > self.max_growth * accepted_mae
        )
        return (
            has_degraded or metrics.model > self.max_share_of_rolling * metrics.rolling
        )


class SelfTuningPrices(LivePanel):
    """After each load, evaluates the serving model on the latest weeks, trains a challenger on drift, and reprices.

    The challenger is trained only on earlier weeks and is promoted only if it performs better on the same holdout rows.
    The panel, errors and prices are kept per product bucket, so only retraining or a market change needs a full scan.
    The result is a drift log with one row per load. The registry must already have a serving model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        settings: Settings = DEFAULTS,
        policy: DriftPolicy = DriftPolicy(),
    ) -> None:
        super().__init__(spark, folder, settings)
        self.registry = registry
        self.policy = policy
        self.errors = self.table("daily_errors", DAILY_ERRORS, PartitionLayout())
        self.recommendations = self.table("recommendations", schemas.RECOMMENDATIONS)
        self.log = self.table("drift_log", DRIFT_LOG, PartitionLayout())

    def follow(self, load_id: str, scope: RebuildScope) -> None:
        if self.log.has_load(load_id):
            return
        model = self.registry.load()
        self._measure(load_id, scope, model)
        drift_report = self._review(load_id)
        if drift_report["promoted"]:
            model = self.registry.load()
            self._measure(load_id, scope, model)
        self._reprice(load_id, scope, model)
        serving_info = {"serving_model": self.registry.current}
        self.log.append(
            load_id,
            create_local_dataframe(
                self.spark, [drift_report | serving_info], DRIFT_LOG
            ),
        )

    def _update_of(
        self, table: VersionedTable, load_id: str, scope: RebuildScope
    ) -> tuple[str, RebuildScope]:
        """Return the update ID and scope for a model-dependent table. A model change forces a full rebuild."""
        model_prefix = f"{self.registry.current}/"
        is_current = (table.last_load or "").startswith(model_prefix)
        return model_prefix + load_id, (
            scope if is_current else replace(scope, products=None)
        )

    def _measure(self, load_id: str, scope: RebuildScope, model: DemandModel) -> None:
        """Write daily errors for the affected buckets. Their own holdout window covers all of their monitored rows."""
        update_id, update_scope = self._update_of(self.errors, load_id, scope)
        affected_df = drop_incomplete_rows(
            self.panel.read(parts_of=update_scope.products)
        )
        bucket = self.panel.layout.column().alias("bucket")
        errors = (
            model.predict(split_by_time(affected_df, self.settings).holdout)
            .groupBy(bucket, "sale_date")
            .agg(
                count("*").alias("rows"),
                mae(col("prediction")).alias("model"),
                mae(rolling_mean_prediction()).alias("rolling"),
            )
        )
        if update_scope.products is not None:
            errors = (
                self.errors.read()
                .join(update_scope.products.select(bucket), "bucket", "left_anti")
                .union(errors)
            )
        self.errors.replace(update_id, errors)

    def _reprice(self, load_id: str, scope: RebuildScope, model: DemandModel) -> None:
        update_id, update_scope = self._update_of(self.recommendations, load_id, scope)
        contexts = attach_sku_stats(
            get_latest_context(update_scope.covered(self.panel)),
            update_scope.covered(self.sku_stats),
        )
        update_scope.store(
            self.recommendations, update_id, recommend(contexts, model, self.settings)
        )

    def _review(self, load_id: str) -> dict:
        """Check the serving model for drift, promote a challenger if it performs better, and return a drift report."""
        model_name = self.registry.current
        error_split = split_by_time(self.errors.read(), self.settings)
        mae_exprs = [
            (F.sum(col(name) * col("rows")) / F.sum("rows")).alias(name)
            for name in ("model", "rolling")
        ]
        metrics = error_split.holdout.agg(
            sum_or_zero("rows").alias("rows"), *mae_exprs
        ).first()
        accepted_mae = self.registry.errors[model_name]
        report = {
            "load": load_id,
            "cutoff_date": error_split.cutoff,
            "monitored_rows": metrics.rows,
            "monitored_model": model_name,
            "monitored_mae": metrics.model,
            "accepted_mae": accepted_mae,
            "rolling_mae": metrics.rolling,
            "drifted": self.policy.has_drifted(metrics, accepted_mae),
            # A serving model named after this load was promoted by an earlier attempt that was then interrupted.
            "promoted": model_name == load_id,
        }
        split = TimeSplit(drop_incomplete_rows(self.panel.read()), error_split.cutoff)
        should_retrain = (
            report["drifted"] and model_name != load_id and not split.train.isEmpty()
        )
        if should_retrain or accepted_mae is None:
            self.registry.record(model_name, metrics.model)
        if not should_retrain:
            return report
        challenger = fit_demand_model(split, self.settings)
        challenger_mae = evaluate_and_save(
            challenger, split, self.settings, self.registry.path(load_id)
        ).model
        return report | {
            "challenger_mae": challenger_mae,
            "promoted": self.registry.record(load_id, challenger_mae),
        }

    def read(self) -> DataFrame:
        return self.log.read()
