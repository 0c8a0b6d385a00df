"""Bit-packed blocks of binned training rows, and the per-task histograms computed from them."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ROWS_PER_BLOCK = 100_000
BLOCK_SCHEMA = "codes binary, residuals binary"
# Residuals are 32-bit fixed-point values in this unit, with enough range for the logarithm of any quantity. Integer
# sums are order-independent, so the trees do not depend on how the rows are partitioned.
FIXED_POINT_UNIT = 2.0**-24
ROOT_NODE = 1
LEAVES_PER_LOOKUP = 64
# Bin codes of shape (words, rows) and residuals of shape (fits, rows). Initially all fits share the labels.
Block = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A regression tree in which the children of node n are 2n and 2n + 1.

    ``splits`` holds each internal node's feature and the last bin that goes left. ``totals`` holds each node's
    residual sum as the real part and its row count as the imaginary part, so that one addition updates both.
    """

    splits: dict[int, tuple[int, int]]
    totals: dict[int, complex]

    def mean(self, node: int) -> float:
        return self.totals[node].real / self.totals[node].imag

    def leaves(self) -> list[int]:
        return [node for node in self.totals if node not in self.splits]


# Trees in boosting order, each with its learning rate.
BoostingSteps = Sequence[tuple[Tree, float]]


class LeafLookup(NamedTuple):
    """Maps each value of a word to a bitmask of the reachable ``leaves``, avoiding a tree traversal per row."""

    leaves: Sequence[int]
    allowed: dict[int, np.ndarray]

    def reached(self, words: np.ndarray) -> np.ndarray:
        """Return a bitmask per row with the bit of its leaf set, or 0 if its leaf is not in ``leaves``."""
        return reduce(
            iand,
            (
                masks.take(words[word], mode="wrap")
                for word, masks in self.allowed.items()
            ),
        )


def _set_bit_positions(masks: np.ndarray) -> np.ndarray:
    """Return the index of the single set bit in each mask, or the bit width if no bit is set."""
    return np.bitwise_count(masks - masks.dtype.type(1))


def _histogram_contributions(residuals: np.ndarray) -> np.ndarray:
    """Return each row's histogram contribution: its residual (real part) and a count of 1 (imaginary part)."""
    contributions = np.full(len(residuals), 1j)
    contributions.real = residuals
    return contributions


class Bins:
    """The bin edges of all features. Features with few bins share a column of codes, each in its own bit field.

    Two byte columns are stored as one word, so that one table lookup covers both.
    """

    def __init__(self, edges: Sequence[np.ndarray]) -> None:
        self.edges = edges
        widths = [len(feature_edges).bit_length() for feature_edges in edges]
        self.bits = max(8, *widths)
        self.per_word = 2 if self.bits == 8 else 1
        self.dtype = np.min_scalar_type(2 ** (self.bits * self.per_word) - 1)
        self.fields: list[tuple[int, int, int]] = []
        column = shift = 0
        for width in widths:
            if shift + width > self.bits:
                column, shift = column + 1, 0
            self.fields.append((column, shift, (2**width - 1) << shift))
            shift += width
        self.words = column // self.per_word + 1
        self.columns = self.words * self.per_word

    def place(self, feature: int) -> tuple[int, int]:
        """Return the word index and bit offset at which a feature's bin is stored."""
        column, shift, _ = self.fields[feature]
        word, part = divmod(column, self.per_word)
        return word, shift + part * self.bits

    def pack(
        self, batches: Iterable[pa.RecordBatch], coded: Sequence[int] = ()
    ) -> Iterator[pa.RecordBatch]:
        """Pack (features..., label) rows into ``BLOCK_SCHEMA`` rows.

        The ``coded`` features are already binned. Their columns are replaced by packed words at the start of each row.
        """
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= ROWS_PER_BLOCK:
                yield self._packed(buffer, coded)
                buffer, row_count = [], 0
        if row_count:
            yield self._packed(buffer, coded)

    def _packed(
        self, batches: Sequence[pa.RecordBatch], coded: Sequence[int]
    ) -> pa.RecordBatch:
        *columns, labels = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        codes = np.zeros((self.words, len(labels)), self.dtype)
        for word in sorted({self.place(feature)[0] for feature in coded}):
            codes[word] = columns.pop(0)
        for feature, edges in enumerate(self.edges):
            if feature not in coded:
                word, shift = self.place(feature)
                codes[word] |= (np.searchsorted(edges, columns.pop(0)) << shift).astype(
                    self.dtype
                )
        residuals = np.rint(labels / FIXED_POINT_UNIT).astype(np.int32)
        return pa.record_batch(
            {"codes": [codes.tobytes()], "residuals": [residuals.tobytes()]}
        )

    def unpack(self, row: tuple[bytes, bytes]) -> Block:
        return (
            np.frombuffer(row[0], self.dtype).reshape(self.words, -1),
            np.frombuffer(row[1], np.int32)[None],
        )

    def lookups(self, tree: Tree, leaves: Sequence[int]) -> list[LeafLookup]:
        starts = range(0, len(leaves), LEAVES_PER_LOOKUP)
        return [
            self._lookup(tree, leaves[start : start + LEAVES_PER_LOOKUP])
            for start in starts
        ]

    def _lookup(self, tree: Tree, leaves: Sequence[int]) -> LeafLookup:
        subtree_masks = dict.fromkeys(tree.totals, 0) | {
            leaf: 1 << index for index, leaf in enumerate(leaves)
        }
        full_mask = 2 ** len(leaves) - 1
        codes = np.arange(2**self.bits)
        reachable = np.full(
            (self.columns, len(codes)), full_mask, np.min_scalar_type(full_mask)
        )
        split_words = set()
        for node, (feature, split_bin) in sorted(tree.splits.items(), reverse=True):
            subtree_masks[node] = subtree_masks[2 * node] | subtree_masks[2 * node + 1]
            if subtree_masks[node]:
                column, shift, mask = self.fields[feature]
                left, right = np.array(
                    [subtree_masks[2 * node], subtree_masks[2 * node + 1]],
                    reachable.dtype,
                )
                reachable[column] &= np.where(
                    (codes & mask) <= (split_bin << shift), ~right, ~left
                )
                split_words.add(column // self.per_word)
        parts = reachable.reshape(self.words, self.per_word, -1)[:, ::-1]
        return LeafLookup(
            leaves,
            {
                word: reduce(np.bitwise_and.outer, parts[word]).ravel()
                for word in split_words or {0}
            },
        )

    def subtract(
        self, ensembles: Sequence[BoostingSteps], blocks: Iterable[Block]
    ) -> Iterator[Block]:
        """Yield the blocks with each ensemble's predictions subtracted from its residuals."""
        tables = [
            (
                fit,
                lookup,
                np.rint(
                    [*(rate * tree.mean(leaf) for leaf in lookup.leaves), 0]
                ).astype(np.int32),
            )
            for fit, steps in enumerate(ensembles)
            for tree, rate in steps
            for lookup in self.lookups(tree, tree.leaves())
        ]
        for codes, residuals in blocks:
            updated_residuals = np.broadcast_to(
                residuals, (len(ensembles), codes.shape[1])
            ).copy()
            for fit, lookup, leaf_values in tables:
                updated_residuals[fit] -= leaf_values.take(
                    _set_bit_positions(lookup.reached(codes)), mode="clip"
                )
            yield codes, updated_residuals

    def root_histograms(
        self, num_fits: int, blocks: Iterable[Block], counted: bool = True
    ) -> Iterator[np.ndarray]:
        """Yield the totals of all of a task's rows by fit, column and code. Rows are aggregated by whole word first.

        If ``counted`` is false, only the residuals are summed, which halves the size of the tables.
        """
        totals = np.zeros(
            (num_fits, self.words, 2 ** (self.bits * self.per_word)),
            complex if counted else float,
        )
        to_contributions = (
            _histogram_contributions if counted else partial(np.asarray, dtype=float)
        )
        for codes, residuals in blocks:
            for fit in range(num_fits):
                contributions = to_contributions(residuals[fit % len(residuals)])
                for histogram, word_codes in zip(totals[fit], codes):
                    np.add.at(histogram, word_codes.astype(np.intp), contributions)
        joint_totals = totals.reshape(num_fits, self.words, -1, 2**self.bits)
        marginals = [joint_totals.sum(axis=-2), joint_totals.sum(axis=-1)][
            : self.per_word
        ]
        yield np.stack(marginals, axis=-2).reshape(num_fits, self.columns, -1)

    def histograms(
        self, fits: Sequence[tuple[Tree, Sequence[int]]], blocks: Iterable[Block]
    ) -> Iterator[np.ndarray]:
        """Yield a task's totals by leaf, column and code for the requested leaves, concatenated in fit order."""
        lookups = [
            (fit, lookup)
            for fit, (tree, leaves) in enumerate(fits)
            for lookup in self.lookups(tree, leaves)
        ]
        totals = [
            np.zeros((self.columns, len(lookup.leaves) << self.bits), complex)
            for _, lookup in lookups
        ]
        for codes, residuals in blocks:
            for histogram, (fit, lookup) in zip(totals, lookups):
                self._count(
                    histogram,
                    lookup.reached(codes),
                    codes,
                    residuals[fit % len(residuals)],
                )
        yield np.hstack(totals).reshape(self.columns, -1, 2**self.bits).swapaxes(0, 1)

    def _count(
        self,
        histogram: np.ndarray,
        leaf_masks: np.ndarray,
        codes: np.ndarray,
        residuals: np.ndarray,
    ) -> None:
        """Accumulate each row with a nonzero leaf mask into that leaf's histogram for every column."""
        row_indices = np.flatnonzero(leaf_masks != 0)
        leaf_indices = _set_bit_positions(leaf_masks.take(row_indices, mode="wrap"))
        leaf_offsets = (
            leaf_indices.astype(np.min_scalar_type(histogram.shape[1])) << self.bits
        )
        contributions = _histogram_contributions(
            residuals.take(row_indices, mode="wrap")
        )
        for word, word_codes in enumerate(codes):
            values = word_codes.take(row_indices, mode="wrap")
            for part in range(self.per_word):
                column = (values >> (part * self.bits)) & (2**self.bits - 1)
                np.add.at(
                    histogram[word * self.per_word + part],
                    (leaf_offsets | column).astype(np.intp),
                    contributions,
                )

    def by_bin(self, histogram: np.ndarray) -> np.ndarray:
        """Convert one leaf's totals by column and code to totals by feature and bin."""
        bin_totals = np.zeros((len(self.fields), 2**self.bits), complex)
        for feature_totals, (column, shift, mask) in zip(bin_totals, self.fields):
            np.add.at(
                feature_totals,
                (np.arange(2**self.bits) & mask) >> shift,
                histogram[column],
            )
        return bin_totals
