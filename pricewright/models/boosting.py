"""Gradient boosting over all training rows, with one Spark aggregation for each level of each tree.

Trees are grown by the same rules as in MLlib's ``GBTRegressor`` and returned as a ``GBTRegressionModel``. MLlib's own
fit keeps several objects per row and aggregates every row at every level. Here a row takes about ten bytes, and only
the smaller child of each split is aggregated: its sibling's histogram is derived by subtraction from the parent's.
"""

import gc
import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import ArrayType

from pricewright.models.features import TARGET
from pricewright.models.histograms import (
    BLOCK_SCHEMA,
    ROOT_NODE,
    FIXED_POINT_UNIT,
    Bins,
    Block,
    BoostingSteps,
    Tree,
)
from pricewright.schemas import DOUBLE, INT, LONG, SERIES_DAY_KEYS, TEXT, record
from pricewright.session import compute_partition_count
from pricewright.settings import Settings
from pricewright.sources import files
from pricewright.sources.formats import create_local_dataframe
from pricewright.sources.scratch import SCRATCH_LABEL, resolve_shared_folder

ROWS_PER_TASK = 10_000_000
MIN_ROWS_FOR_EDGES = 10_000
# Comparing a value with this many edges costs less than sending it to Python.
MAX_EDGES_COMPARED = 15
# With more tasks than this, histograms are first merged on the executors using treeReduce.
MAX_HISTOGRAMS_AT_ONCE = 64
# Residuals are updated incrementally, and recomputed from the labels at this interval to keep the lineage short.
ROUNDS_PER_LINEAGE = 17
# Blocks are already bytes, so serialized storage would only compress and copy them again.
DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Above the number of objects a task allocates, but below the number created by importing NumPy and Arrow.
MAX_GC_SCANNED_OBJECTS = 20_000

NODE_DATA_SCHEMA = record(
    id=INT,
    prediction=DOUBLE,
    impurity=DOUBLE,
    impurityStats=ArrayType(DOUBLE),
    rawCount=LONG,
    gain=DOUBLE,
    leftChild=INT,
    rightChild=INT,
    split=record(
        featureIndex=INT, leftCategoriesOrThreshold=ArrayType(DOUBLE), numCategories=INT
    ),
)
SAVED_NODES_SCHEMA = record(treeID=INT, nodeData=NODE_DATA_SCHEMA)
SAVED_TREES_SCHEMA = record(treeID=INT, metadata=TEXT, weights=DOUBLE)


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that form at most ``max_bins`` bins of roughly equal frequency."""
    distinct, counts = np.unique(
        values[~np.isnan(values)].astype(float), return_counts=True
    )
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = cumulative_counts[-1] / max_bins
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _gain(
    left: np.ndarray | complex, right: np.ndarray | complex
) -> np.ndarray | float:
    """Return a split's reduction in the sum of squared errors."""
    return (
        (left.real / left.imag - right.real / right.imag) ** 2
        * (left.imag * right.imag)
        / (left.imag + right.imag)
    )


def _split(tree: Tree, node: int, bin_totals: np.ndarray, min_leaf_rows: int) -> None:
    """Apply a leaf's best split with at least ``min_leaf_rows`` rows on each side, if its gain is positive."""
    left = bin_totals.cumsum(axis=1)
    right = left[:, -1:] - left
    tree.totals[node] = complex(left[0, -1])
    is_valid = np.minimum(left.imag, right.imag) >= max(min_leaf_rows, 1)
    gains = np.zeros(left.shape)
    gains[is_valid] = _gain(left[is_valid], right[is_valid])
    best_split = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best_split] > 0:
        tree.splits[node] = best_split
        tree.totals.update(
            {
                2 * node: complex(left[best_split]),
                2 * node + 1: complex(right[best_split]),
            }
        )


def _smaller_child(tree: Tree, node: int) -> int:
    return min(2 * node, 2 * node + 1, key=lambda child: tree.totals[child].imag)


def _run_with_gc_freeze(
    histograms: Callable, blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Compute a task's histograms, first exempting the worker's loaded libraries from garbage collection.

    A worker runs GC after every task. Scanning the libraries takes as long as aggregating millions of rows, and a fit
    runs hundreds of tasks per worker. Garbage from later tasks is collected as usual.
    """
    if len(gc.get_objects()) > MAX_GC_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()
    return histograms(blocks)


def _summed(blocks: RDD, histograms: Callable) -> np.ndarray:
    partial_sums = blocks.mapPartitions(partial(_run_with_gc_freeze, histograms))
    depth = math.ceil(math.log(partial_sums.getNumPartitions(), MAX_HISTOGRAMS_AT_ONCE))
    return (
        partial_sums.treeReduce(add, depth) if depth > 1 else partial_sums.reduce(add)
    )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows, persisted on the executors for reuse across fits."""

    spark: SparkSession
    blocks: RDD
    bins: Bins

    def boost(self, learner: GBTRegressor) -> GBTRegressionModel:
        """Fit on squared error with the learner's rounds, depth, step size and leaf size."""
        return self.boost_together([learner])[0]

    def boost_together(
        self, learners: Sequence[GBTRegressor]
    ) -> list[GBTRegressionModel]:
        """Fit an independent model per learner, sharing one copy of the bin codes and every pass over it."""
        ensembles: list[list[tuple[Tree, float]]] = [[] for _ in learners]
        cached, counts = [self.blocks], 0
        try:
            for iteration in range(max(learner.getMaxIter() for learner in learners)):
                if iteration:
                    source, start = (
                        (cached[-1], iteration - 1)
                        if iteration % ROUNDS_PER_LINEAGE
                        else (self.blocks, 0)
                    )
                    update_residuals = partial(
                        self.bins.subtract, [steps[start:] for steps in ensembles]
                    )
                    cached.append(
                        source.mapPartitions(update_residuals).persist(
                            DESERIALIZED_STORAGE_LEVEL
                        )
                    )
                # Every root contains all rows, so row counts are computed in the first round only.
                roots = counts + _summed(
                    cached[-1],
                    partial(
                        self.bins.root_histograms, len(ensembles), counted=not iteration
                    ),
                )
                counts = 1j * roots.imag
                if len(cached) > 2:
                    cached.pop(1).unpersist()
                for steps, tree, learner in zip(
                    ensembles, self._grow(cached[-1], roots, learners), learners
                ):
                    if iteration < learner.getMaxIter():
                        steps.append(
                            (tree, 2 * learner.getStepSize() if iteration else 1.0)
                        )
        finally:
            for blocks in cached[1:]:
                blocks.unpersist()
        return [
            self._as_model(steps, learner)
            for steps, learner in zip(ensembles, learners)
        ]

    def _grow(
        self, blocks: RDD, roots: np.ndarray, learners: Sequence[GBTRegressor]
    ) -> list[Tree]:
        """Grow one tree per learner, level by level, starting from the root histograms."""
        trees = [Tree({}, {ROOT_NODE: complex(root[0].sum())}) for root in roots]
        levels = [{ROOT_NODE: root} for root in roots]
        while any(
            pending_nodes := list(map(self._split_level, trees, levels, learners))
        ):
            histograms = iter(
                _summed(
                    blocks,
                    partial(self.bins.histograms, list(zip(trees, pending_nodes))),
                )
            )
            for fit, children in enumerate(pending_nodes):
                computed = {child: next(histograms) for child in children}
                levels[fit] = computed | {
                    child ^ 1: levels[fit][child // 2] - computed[child]
                    for child in children
                }
        return trees

    def _split_level(
        self, tree: Tree, level: dict[int, np.ndarray], learner: GBTRegressor
    ) -> list[int]:
        """Split the nodes of a level, and return the children whose histograms must be computed for the next one."""
        max_depth = learner.getMaxDepth()
        min_leaf_rows = learner.getMinInstancesPerNode()
        for node, histogram in level.items():
            if node < 2**max_depth:
                _split(tree, node, self.bins.by_bin(histogram), min_leaf_rows)
        return [
            _smaller_child(tree, node)
            for node in level
            if node in tree.splits and 2 * node < 2**max_depth
        ]

    def _saved_nodes(self, tree: Tree, scale: float) -> Iterator[dict]:
        """Yield a tree's node records, numbered depth first. Impurities do not affect splits and are left at zero."""
        node_ids = {
            node: node_id for node_id, node in enumerate(sorted(tree.totals, key=bin))
        }
        for node, node_id in node_ids.items():
            row_count = tree.totals[node].imag
            prediction = scale * tree.mean(node)
            feature, thresholds, gain = -1, [], -1.0
            if node in tree.splits:
                feature, split_bin = tree.splits[node]
                thresholds = [self.bins.edges[feature][split_bin]]
                gain = (
                    scale**2
                    * _gain(tree.totals[2 * node], tree.totals[2 * node + 1])
                    / row_count
                )
            yield {
                "id": node_id,
                "prediction": prediction,
                "impurity": 0.0,
                "impurityStats": [
                    row_count,
                    row_count * prediction,
                    row_count * prediction**2,
                ],
                "rawCount": int(row_count),
                "gain": gain,
                "leftChild": node_ids.get(2 * node, -1),
                "rightChild": node_ids.get(2 * node + 1, -1),
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": thresholds,
                    "numCategories": -1,
                },
            }

    def _as_model(
        self, steps: BoostingSteps, learner: GBTRegressor
    ) -> GBTRegressionModel:
        """Write the trees in MLlib's model format and load them back, the only way MLlib accepts prebuilt trees."""

        def build_metadata(class_name: str, params: dict) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": learner.uid,
                "timestamp": 0,
            }
            sizes = {"numFeatures": len(self.bins.edges), "numTrees": len(steps)}
            return json.dumps(
                header
                | sizes
                | {"sparkVersion": "4.1.0", "paramMap": params, "defaultParamMap": {}}
            )

        trees, nodes = [], []
        for tree_id, (tree, rate) in enumerate(steps):
            weight = learner.getStepSize() if tree_id else 1.0
            trees.append(
                {
                    "treeID": tree_id,
                    "metadata": build_metadata("DecisionTreeRegressionModel", {}),
                    "weights": weight,
                }
            )
            nodes += [
                {"treeID": tree_id, "nodeData": node}
                for node in self._saved_nodes(tree, FIXED_POINT_UNIT * rate / weight)
            ]
        params = {
            param.name: value for param, value in learner.extractParamMap().items()
        }
        with files.temporary_folder(
            self.spark, resolve_shared_folder(self.spark), SCRATCH_LABEL
        ) as folder:
            files.write_text(
                self.spark,
                f"{folder}/metadata/part-00000",
                build_metadata("GBTRegressionModel", params),
            )
            create_local_dataframe(self.spark, trees, SAVED_TREES_SCHEMA).coalesce(
                1
            ).write.parquet(f"{folder}/treesMetadata")
            create_local_dataframe(self.spark, nodes, SAVED_NODES_SCHEMA).coalesce(
                1
            ).write.parquet(f"{folder}/data")
            return GBTRegressionModel.load(folder)


def _packed(examples_df: DataFrame, bins: Bins) -> DataFrame:
    """Pack (features..., label) rows into ``BLOCK_SCHEMA`` blocks. Features with few bins are bit-packed in the JVM."""
    *feature_names, label_col = examples_df.columns
    prebinned = [
        feature
        for feature, edges in enumerate(bins.edges)
        if len(edges) <= MAX_EDGES_COMPARED
    ]
    words: dict[int, Column] = {}
    for feature in prebinned:
        (word, shift), edges = bins.place(feature), bins.edges[feature].tolist()
        code = lit(len(edges) << shift)
        for bin_index, edge in reversed(list(enumerate(edges))):
            code = when(
                col(feature_names[feature]) <= edge, bin_index << shift
            ).otherwise(code)
        words[word] = words[word].bitwiseOR(code) if word in words else code
    raw_cols = [
        name for feature, name in enumerate(feature_names) if feature not in prebinned
    ]
    input_df = examples_df.select(
        *(codes.alias(f"word_{word}") for word, codes in words.items()),
        *raw_cols,
        label_col,
    )
    return input_df.mapInArrow(partial(bins.pack, coded=prebinned), BLOCK_SCHEMA)


@contextmanager
def binned(
    train: DataFrame, rows: int, features: Sequence[Column], settings: Settings
) -> Iterator[BinnedRows]:
    """Bin all ``rows`` training rows, and persist them on the executors until the context exits.

    Bin edges are computed from a sample of the same size as MLlib's. Rows are sampled by a seeded hash of their keys,
    so the sample does not depend on the cluster size.
    """
    spark = train.sparkSession
    feature_cols = [
        feature.alias(f"feature_{index}") for index, feature in enumerate(features)
    ]
    in_sample = pmod(xxhash64(lit(settings.seed), *SERIES_DAY_KEYS), rows) < max(
        settings.max_bins**2, MIN_ROWS_FOR_EDGES
    )
    sample = train.filter(in_sample).select(*feature_cols).toArrow()
    bins = Bins(
        [
            compute_bin_edges(values.to_numpy(), settings.max_bins)
            for values in sample.columns
        ]
    )
    packed_df = _packed(train.select(*feature_cols, TARGET), bins)
    blocks = (
        packed_df.repartition(compute_partition_count(spark, rows, ROWS_PER_TASK))
        .rdd.map(bins.unpack)
        .persist(DESERIALIZED_STORAGE_LEVEL)
    )
    try:
        blocks.count()
        yield BinnedRows(spark, blocks, bins)
    finally:
        blocks.unpersist()
