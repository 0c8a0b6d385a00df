"""A demand model stored as a table with one regression tree per row."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, size, when
from pyspark.sql.types import ArrayType

from pricewright import schemas
from pricewright.models.base import DemandModel
from pricewright.models.leaf_masks import LeafMasks
from pricewright.sources.formats import write_parquet

TREES_PER_BLOCK = 50
# The model is sent to every executor, so its size is checked on loading.
MAX_TREES = 2_000
MAX_NODES_PER_TREE = 1_023


def build_scoring_function(
    trees: Sequence[Sequence[dict]], resolve_column: Callable[[str], Column] = col
) -> Callable[[Column], Column]:
    """Build a function that maps each row's array of log prices to an array of predictions."""
    blocks = [
        LeafMasks(trees[start : start + TREES_PER_BLOCK])
        for start in range(0, len(trees), TREES_PER_BLOCK)
    ]
    features = sorted({name for block in blocks for name in block.context_features})
    # A feature is either a panel column or a one-hot indicator of the form 'country_top=NAME'.
    columns = sorted({name.partition("=")[0] for name in features})

    def get_feature_values(feature: str, arrays: dict[str, pa.Array]) -> np.ndarray:
        column, is_indicator, category = feature.partition("=")
        values = (
            pc.equal(arrays[column], category).fill_null(False)
            if is_indicator
            else arrays[column]
        )
        return values.cast(pa.float64()).to_numpy(zero_copy_only=False)

    @arrow_udf(ArrayType(schemas.DOUBLE))
    def score_trees(log_prices: pa.Array, *arrays: pa.Array) -> pa.Array:
        context = {
            feature: get_feature_values(feature, dict(zip(columns, arrays)))
            for feature in features
        }
        prices_per_row = log_prices.value_lengths().fill_null(0).to_numpy()
        flat_prices = log_prices.flatten().to_numpy(zero_copy_only=False)
        scores = sum(
            (block.score(context, flat_prices, prices_per_row) for block in blocks),
            np.zeros(len(flat_prices)),
        )
        return pa.ListArray.from_arrays(
            np.append(0, prices_per_row).cumsum(dtype=np.int32), scores
        )

    return lambda log_prices: score_trees(log_prices, *map(resolve_column, columns))


class TreeTableModel(DemandModel):
    """A tree ensemble that sums leaf values. Values up to the threshold go left; larger or missing ones go right.

    Scoring uses an Arrow UDF. As CASE expressions, thousands of nodes take longer to compile than to run
    and exceed the limits of whole-stage code generation.
    """

    def __init__(self, trees_df: DataFrame) -> None:
        self.trees = trees_df
        nodes_within_limit = when(
            size("nodes") <= MAX_NODES_PER_TREE, col("nodes")
        ).alias("nodes")
        tree_nodes = (
            trees_df.orderBy("tree_id")
            .limit(MAX_TREES + 1)
            .select(nodes_within_limit)
            .toArrow()["nodes"]
            .to_pylist()
        )
        if len(tree_nodes) > MAX_TREES or None in tree_nodes:
            raise ValueError(
                f"A saved model may have {MAX_TREES} trees of {MAX_NODES_PER_TREE} nodes at most"
            )
        self._score = build_scoring_function(tree_nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeTableModel":
        return cls(spark.read.schema(schemas.TREES).parquet(path))

    def save(self, path: str) -> None:
        write_parquet(self.trees, path)

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self._score(array("log_price"))[0])

    def predict_each(self, df: DataFrame, log_prices: Column) -> DataFrame:
        return df.withColumn("predictions", self._score(log_prices))
