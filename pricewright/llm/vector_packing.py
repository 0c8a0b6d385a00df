"""Pack instruction examples under simultaneous limits on tokens, segments and loss tokens.

Uses the dot-product heuristic from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from collections import defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricewright.llm.packing import Piece, pack_blocks, concat_and_pad
from pricewright.llm.tokens import BYTE_BPE_FILE, broadcast_vocabulary

PACKED_COLUMNS = "n_loss_tokens int, input_ids binary, loss_mask binary"
ID_BYTES = 4


class SequenceLimits(NamedTuple):
    """Capacity limits for one packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def dot_product_packing(
    demands: Sequence[tuple[int, ...]], capacity: Sequence[int]
) -> list[list[int]]:
    """Return the item indices packed into each bin.

    Bins are filled one at a time. The next item is the one that fits and has the largest dot product with the bin's
    remaining capacity. Both vectors are normalised by total capacity, and each resource is weighted by its average
    demand so that the scarcest one dominates. Ties go to the demand vector that appears first in the input.
    """
    items_by_demand: dict[tuple[int, ...], deque[int]] = defaultdict(deque)
    for item_idx, demand in enumerate(demands):
        items_by_demand[demand].append(item_idx)
    if not items_by_demand:
        return []
    queues = list(items_by_demand.values())
    bin_capacity = np.array(capacity, float)[:, None]
    # One column per distinct demand vector, so that duplicates do not increase the cost of a step.
    distinct_demands = np.array(list(items_by_demand), float).T.copy()
    if (distinct_demands > bin_capacity).any():
        raise ValueError(f"An item exceeds the capacity {tuple(capacity)}")
    weighted_demands = (
        distinct_demands * np.mean(demands, axis=0)[:, None] / bin_capacity**3
    )
    has_pending = np.ones(len(queues), bool)

    bins: list[list[int]] = []
    while has_pending.any():
        remaining_capacity = bin_capacity.copy()
        is_eligible = has_pending
        items = []
        while is_eligible.any():
            best_idx = (
                (weighted_demands * remaining_capacity).sum(axis=0) * is_eligible
            ).argmax()
            items.append(queues[best_idx].popleft())
            has_pending[best_idx] = bool(queues[best_idx])
            remaining_capacity[:, 0] -= distinct_demands[:, best_idx]
            is_eligible = has_pending & (distinct_demands <= remaining_capacity).all(
                axis=0
            )
        bins.append(items)
    return bins


def pack_examples(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Encode all examples and pack them into sequences within ``limits``, returning one row per sequence.

    An example is the optional ``prompt`` column, masked from the loss, followed by ``text`` and ``end_id``, which
    contribute to it. Null prompts and texts are treated as empty. An example is split only if it cannot fit in a
    single sequence, and no tokens are dropped. Input rows are not deduplicated.

    ``segments`` lists the pieces contiguously from offset 0. ``input_ids`` holds little-endian unsigned 32-bit ids
    and ``loss_mask`` one byte per id. They are padded to ``limits.tokens`` with ``end_id`` and 0 respectively, unless
    ``n_tokens`` is a power of two: those sequences can be batched with others of the same length without padding.
    """
    if min(limits) < 1:
        raise ValueError(f"Every limit must be positive: {limits}")

    def assign_bins(pieces: list[Piece]) -> list[list[int]]:
        return dot_product_packing(
            [(len(piece.ids), 1, piece.n_loss) for piece in pieces], limits
        )

    def build_row(pieces: list[Piece]) -> dict:
        mask = b"".join(
            b"\0" * piece.n_prompt + b"\1" * piece.n_loss for piece in pieces
        )
        length = len(mask) if len(mask).bit_count() == 1 else limits.tokens
        return {
            "n_loss_tokens": sum(piece.n_loss for piece in pieces),
            "input_ids": concat_and_pad(
                (piece.ids for piece in pieces), length, end_id, f"<u{ID_BYTES}"
            ),
            "loss_mask": mask.ljust(length, b"\0"),
        }

    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path, BYTE_BPE_FILE)
    split_limits = {"max_tokens": limits.tokens, "max_loss_tokens": limits.loss_tokens}
    return pack_blocks(
        docs,
        vocabulary,
        assign_bins,
        build_row,
        PACKED_COLUMNS,
        end_id=end_id,
        prompt=prompt,
        **split_limits,
    )
