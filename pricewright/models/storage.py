"""Demand model persistence and a registry that tracks the active model."""

import json
from dataclasses import asdict

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from pricewright import schemas
from pricewright.models.base import DemandModel
from pricewright.models.evaluation import holdout_mae
from pricewright.models.features import FEATURES, TARGET, TrainingProfile
from pricewright.models.training import BoostedModel, TrainedModel
from pricewright.models.trees import TreeTableModel
from pricewright.operators.holdout import TimeSplit
from pricewright.settings import Settings
from pricewright.sources import files
from pricewright.sources.formats import MissingInputError

METADATA_FILE = "metadata.json"
REGRESSOR_DIR = "regressor"


def evaluate_and_save(
    model: TrainedModel, split: TimeSplit, settings: Settings, path: str
) -> Row:
    """Save a boosted model with its encoding, settings and holdout errors, and return those errors."""
    spark = split.panel.sparkSession
    errors = holdout_mae(split.holdout, model, model.profile.target_mean)
    metadata = {
        "cutoff_date": split.cutoff.isoformat(),
        "train_rows": model.profile.rows,
        "holdout_rows": errors.rows,
        "target": TARGET,
        "features": list(model.features),
        "countries": model.profile.countries,
        "mae_log_qty_holdout": errors.model,
        "constant_mae": errors.constant,
        "profile": asdict(model.profile),
        "settings": asdict(settings),
    }
    # Truncate the metadata first and write it last, so an interrupted save is never loaded as a valid model.
    files.write_text(spark, f"{path}/{METADATA_FILE}", "")
    model.regressor.write().overwrite().save(f"{path}/{REGRESSOR_DIR}")
    files.write_text(spark, f"{path}/{METADATA_FILE}", json.dumps(metadata, indent=2))
    return errors


def _load_metadata(spark: SparkSession, path: str) -> dict:
    if not files.exists(spark, f"{path}/{METADATA_FILE}"):
        raise MissingInputError(f"There is no saved model at {path}")
    try:
        return json.loads(files.read_text(spark, f"{path}/{METADATA_FILE}"))
    except json.JSONDecodeError as error:
        raise MissingInputError(
            f"The model at {path} was not saved to its end"
        ) from error


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read a trained model's metadata as a single-row DataFrame."""
    _load_metadata(spark, path)
    return spark.read.json(
        f"{path}/{METADATA_FILE}",
        schemas.MODEL_METADATA,
        multiLine=True,
        mode="FAILFAST",
    )


def load_trained(spark: SparkSession, path: str) -> TrainedModel:
    """Load a boosted model, using the default features if its metadata lists none."""
    metadata = _load_metadata(spark, path)
    regressor = GBTRegressionModel.load(f"{path}/{REGRESSOR_DIR}")
    return BoostedModel(
        regressor,
        TrainingProfile(**metadata["profile"]),
        tuple(metadata.get("features") or FEATURES),
    )


def load_model(spark: SparkSession, path: str) -> DemandModel:
    """Load a model from either a trained model directory or a Parquet table of trees."""
    if files.exists(spark, path) and not files.exists(spark, f"{path}/{METADATA_FILE}"):
        return TreeTableModel.load(spark, path)
    return load_trained(spark, path)


class ModelRegistry:
    """A registry of named models in one folder that tracks their holdout errors and the active model."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._journal = files.Journal(spark, f"{folder}/journal")

    def path(self, name: str) -> str:
        """Return the storage path for the named model, whether or not it has been saved yet."""
        return f"{self.folder}/models/{name}"

    def _state(self) -> dict:
        return self._journal.latest({"current": None, "holdout_mae": {}})

    @property
    def current(self) -> str | None:
        """The name of the active model."""
        return self._state()["current"]

    @property
    def errors(self) -> dict[str, float | None]:
        """The latest holdout error recorded for each model."""
        return self._state()["holdout_mae"]

    def load(self, name: str | None = None) -> DemandModel:
        """Load a model by name, defaulting to the active model."""
        return load_model(self.spark, self.path(name or self.current))

    def record(self, name: str, error: float | None) -> bool:
        """Record a saved model's holdout error and return whether it was promoted to active.

        A model is promoted if it is the first, or if its error is strictly below that of the active model.
        """
        state = self._state()
        current_name = state["current"]
        current_error = state["holdout_mae"].get(state["current"])
        is_better = (
            name != current_name
            and None not in (error, current_error)
            and error < current_error
        )
        promoted = current_name is None or is_better
        errors = state["holdout_mae"] | {name: error}
        self._journal.append(
            {"current": name if promoted else current_name, "holdout_mae": errors}
        )
        return promoted
