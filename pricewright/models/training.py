"""Training of tree ensembles, which are represented and saved as MLlib models."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, transform

from pricewright.models.base import DemandModel
from pricewright.models.boosting import binned
from pricewright.models.features import FEATURES, TARGET, TrainingProfile
from pricewright.models.leaf_masks import PRICE_FEATURE
from pricewright.models.trees import build_scoring_function
from pricewright.operators.holdout import TimeSplit
from pricewright.schemas import SERIES_DAY_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import cached

# Each tree level runs as a separate job, where launching a task costs about as much as scanning this many rows.
TASK_OVERHEAD_ROWS = 25_000
MAX_ROWS_PER_TASK = 500_000
FOREST_TREES = 20
FOREST_DEPTH = 8
# MLlib's debug string lists each tree's nodes in depth-first order, with values at full precision.
TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class TrainedModel(DemandModel):
    """An MLlib regressor and its feature encoding."""

    regressor: Model
    profile: TrainingProfile
    features: Sequence[str] = FEATURES

    def predict(self, df: DataFrame) -> DataFrame:
        return self.regressor.transform(
            df.withColumn("features", self.profile.assemble_features())
        ).drop("features")


def _extract_tree_nodes(
    regressor: GBTRegressionModel, feature_names: Sequence[str]
) -> list[list[dict]]:
    """Parse each tree's nodes from the debug string, scaling leaf values by the tree's weight.

    Fetching the nodes individually would take thousands of JVM calls.
    """
    trees = []
    for tree_text, weight in zip(
        regressor.toDebugString.split(" Tree ")[1:], regressor.treeWeights, strict=True
    ):
        nodes, parent_stack = [], []
        for next_index, (feature, threshold, value) in enumerate(
            TREE_NODE_PATTERN.findall(tree_text), start=1
        ):
            if feature:
                nodes.append(
                    {
                        "feature": feature_names[int(feature)],
                        "threshold": float(threshold),
                        "left_node": next_index,
                    }
                )
                parent_stack.append(nodes[-1])
            else:
                nodes.append(
                    {
                        "feature": None,
                        "threshold": None,
                        "leaf_value": weight * float(value),
                    }
                )
                if parent_stack:
                    parent_stack.pop()["right_node"] = next_index
        trees.append(nodes)
    if sum(map(len, trees)) != regressor.totalNumNodes:
        raise ValueError(
            "The boosted model has nodes that are neither leaves nor splits at a threshold"
        )
    return trees


class BoostedModel(TrainedModel):
    """Boosted trees scored with leaf masks, which avoids duplicating rows per price and traversing every tree."""

    @cached_property
    def _score(self) -> Callable[[Column], Column]:
        feature_names = [
            *self.profile.means,
            *(f"market {i}" for i in range(len(self.profile.countries))),
        ]
        encoded_features = dict(zip(feature_names, self.profile.encode_features()))
        score = build_scoring_function(
            _extract_tree_nodes(self.regressor, feature_names), encoded_features.get
        )
        if PRICE_FEATURE not in encoded_features:
            return score
        return lambda log_prices: score(
            transform(log_prices, lambda x: self.profile.encode(PRICE_FEATURE, x))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        observed_log_price = (
            col(PRICE_FEATURE) if PRICE_FEATURE in self.profile.means else lit(0.0)
        )
        return df.withColumn("prediction", self._score(array(observed_log_price))[0])

    def predict_each(self, df: DataFrame, log_prices: Column) -> DataFrame:
        return df.withColumn("predictions", self._score(log_prices))


def build_gbt_regressor(settings: Settings = DEFAULTS) -> GBTRegressor:
    """Build a gradient-boosted tree regressor with squared error loss.

    MLlib gives its first tree full weight and fits the others to twice the residual, so it needs half the rounds
    that other libraries do at the same learning rate. It has no L2 penalty on leaves.
    """
    return GBTRegressor(
        lossType="squared",
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxIter=settings.boosting_rounds,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )


def build_random_forest_regressor(
    settings: Settings = DEFAULTS,
) -> RandomForestRegressor:
    """Build a small random forest regressor as a benchmark for boosting."""
    return RandomForestRegressor(
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        featureSubsetStrategy="0.7",
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )


def fit_forest(split: TimeSplit, settings: Settings = DEFAULTS) -> TrainedModel:
    """Fit a random forest on all training rows. Rows must have no missing values.

    MLlib samples per partition, so rows are partitioned and sorted deterministically to make the model reproducible
    on a cluster of any size.
    """
    profile = TrainingProfile.of(split).require_rows()
    num_partitions = math.ceil(
        max(
            math.sqrt(profile.rows / TASK_OVERHEAD_ROWS),
            profile.rows / MAX_ROWS_PER_TASK,
        )
    )
    partitioned_df = split.train.repartition(
        num_partitions, *SERIES_DAY_KEYS
    ).sortWithinPartitions(*SERIES_DAY_KEYS)
    with cached(
        partitioned_df.select(
            profile.assemble_features().alias("features"), col(TARGET).alias("label")
        )
    ) as examples_df:
        return TrainedModel(
            build_random_forest_regressor(settings).fit(examples_df), profile
        )


def fit_boosted_models(
    split: TimeSplit,
    learners: Sequence[GBTRegressor],
    settings: Settings = DEFAULTS,
    features: Sequence[str] = FEATURES,
) -> list[TrainedModel]:
    """Profile and bin all training rows once, then fit the learners in shared passes. Rows must have no missing values."""
    return fit_with_profile(
        split.train,
        TrainingProfile.of(split, features).require_rows(),
        learners,
        settings,
        features,
    )


def fit_with_profile(
    train_df: DataFrame,
    profile: TrainingProfile,
    learners: Sequence[GBTRegressor],
    settings: Settings,
    features: Sequence[str],
) -> list[TrainedModel]:
    """Fit every learner using a precomputed profile of the training rows."""
    with binned(
        train_df, profile.rows, profile.encode_features(), settings
    ) as binned_data:
        return [
            BoostedModel(regressor, profile, features)
            for regressor in binned_data.boost_together(learners)
        ]


def fit_demand_model(
    split: TimeSplit, settings: Settings = DEFAULTS, features: Sequence[str] = FEATURES
) -> TrainedModel:
    """Fit a single boosted-tree model of log demand for all products."""
    return fit_boosted_models(
        split, [build_gbt_regressor(settings)], settings, features
    )[0]
