"""Vectorised evaluation of regression trees inside a task.

Instead of traversing the trees, each feature value selects a bitmask of candidate leaves, and intersecting the masks
of all features gives each tree's exit leaf (based on QuickScorer, Lucchese et al., SIGIR 2015). The masks of the
non-price features are combined once per row, regardless of how many prices the row is scored at.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

PRICE_FEATURE = "log_price"
LEAVES_PER_MASK = 64
# Batches are sized so that their masks stay in the CPU cache while each feature is applied.
ROWS_PER_BATCH = 512
POINTS_PER_BATCH = 1024

# A leaf's value and the interval (lower, upper] of each feature on its decision path.
Leaf = tuple[float, dict[str, tuple[float, float]]]
# NumPy sorts NaN last, so an upper bound of NaN includes missing values, which go right at every split.
UNBOUNDED_RANGE = (-math.inf, math.nan)


def reachable_leaves(nodes: Sequence[dict]) -> Iterator[Leaf]:
    """Yield the leaves of one tree, skipping unreachable branches."""
    stack = [(0, {})]
    while stack:
        node_index, intervals = stack.pop()
        node = nodes[node_index]
        feature = node["feature"]
        threshold = node["threshold"]
        if feature is None:
            yield node["leaf_value"], intervals
            continue
        lower, upper = intervals.get(feature, UNBOUNDED_RANGE)
        if threshold is None or not threshold > lower:
            stack.append((node["right_node"], intervals))
        elif threshold >= upper:
            stack.append((node["left_node"], intervals))
        else:
            stack.append((node["left_node"], intervals | {feature: (lower, threshold)}))
            stack.append(
                (node["right_node"], intervals | {feature: (threshold, upper)})
            )


class LeafMasks:
    """Bitmask lookup tables for a few dozen trees. Each tree uses one 64-bit lane per 64 leaves."""

    def __init__(self, trees: Sequence[Sequence[dict]]) -> None:
        lanes = [
            leaves[start : start + LEAVES_PER_MASK]
            for leaves in (list(reachable_leaves(nodes)) for nodes in trees)
            for start in range(0, len(leaves), LEAVES_PER_MASK)
        ]
        # Each lane has a sentinel slot with value 0, selected when none of the lane's leaves is reached.
        self.values = np.zeros((len(lanes), LEAVES_PER_MASK + 1))
        for lane, leaves in enumerate(lanes):
            self.values[lane, : len(leaves)] = [value for value, _ in leaves]
        used_features = {
            feature
            for leaves in lanes
            for _, intervals in leaves
            for feature in intervals
        }
        self.context_features = sorted(used_features - {PRICE_FEATURE})
        self.tables = {
            feature: self._table(lanes, feature)
            for feature in [PRICE_FEATURE, *self.context_features]
        }

    @staticmethod
    def _table(
        lanes: Sequence[Sequence[Leaf]], feature: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's thresholds and, for each bin they define, one mask per lane."""
        bounds = np.full((len(lanes), LEAVES_PER_MASK, 2), -math.inf)
        for lane, leaves in enumerate(lanes):
            bounds[lane, : len(leaves)] = [
                intervals.get(feature, UNBOUNDED_RANGE) for _, intervals in leaves
            ]
        edges = np.unique(np.append(bounds, UNBOUNDED_RANGE))
        start_bin, end_bin = np.moveaxis(np.searchsorted(edges, bounds), -1, 0)
        bins = np.arange(len(edges) - 1)[:, None, None]
        masks = np.packbits(
            (start_bin <= bins) & (bins < end_bin), axis=-1, bitorder="little"
        )
        return edges[1:-1], np.ascontiguousarray(masks).view("<u8")[..., 0]

    def _allowed(self, feature: str, values: np.ndarray) -> np.ndarray:
        thresholds, masks = self.tables[feature]
        return masks.take(np.searchsorted(thresholds, values), axis=0)

    def score(
        self,
        context: dict[str, np.ndarray],
        log_prices: np.ndarray,
        prices_per_row: np.ndarray,
    ) -> np.ndarray:
        """Return the sum of leaf values at each of ``log_prices``, a flat array ordered by context row."""
        price_offsets = np.append(0, prices_per_row).cumsum(dtype=np.intp)
        scores = np.empty(len(log_prices))
        for start in range(0, len(prices_per_row), ROWS_PER_BATCH):
            end = min(start + ROWS_PER_BATCH, len(prices_per_row))
            row_slice, price_slice = slice(start, end), slice(
                price_offsets[start], price_offsets[end]
            )
            batch_context = {
                feature: context[feature][row_slice]
                for feature in self.context_features
            }
            scores[price_slice] = self._score(
                batch_context, log_prices[price_slice], prices_per_row[row_slice]
            )
        return scores

    def _score(
        self,
        context: dict[str, np.ndarray],
        log_prices: np.ndarray,
        prices_per_row: np.ndarray,
    ) -> np.ndarray:
        num_lanes, slots_per_lane = self.values.shape
        context_masks = np.full(
            (len(prices_per_row), num_lanes), np.iinfo(np.uint64).max, np.uint64
        )
        for feature, values in context.items():
            context_masks &= self._allowed(feature, values)
        row_indices = np.repeat(np.arange(len(prices_per_row)), prices_per_row)
        lane_offsets = np.arange(num_lanes) * slots_per_lane
        scores = np.empty(len(log_prices))
        for start in range(0, len(log_prices), POINTS_PER_BATCH):
            batch = slice(start, start + POINTS_PER_BATCH)
            exit_masks = context_masks.take(row_indices[batch], axis=0) & self._allowed(
                PRICE_FEATURE, log_prices[batch]
            )
            scores[batch] = self.values.take(
                lane_offsets + np.bitwise_count(exit_masks - np.uint64(1))
            ).sum(axis=1)
        return scores
