"""Build binary training files by packing documents into token id matrices with best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.llm.packing import Piece, pack_blocks, concat_and_pad
from pricewright.llm.tokens import BYTE_BPE_FILE, BytePairEncoder, broadcast_vocabulary

MATRIX_COLUMNS = "input_ids binary, position_ids binary, cu_seqlens array<int>"
POSITION_TYPE = "<u2"


class CapacityTree:
    """Open rows indexed by remaining capacity. A max segment tree finds the best fit in O(log row_length)."""

    def __init__(self, row_length: int) -> None:
        self._leaves = 1 << row_length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, capacity: int) -> None:
        if capacity:
            self._rows[capacity].append(row)
            self._refresh(capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the row with the smallest sufficient capacity and return (row, capacity), or None if no row fits."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        largest = capacity if self._rows[capacity] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], row_length: int) -> list[list[int]]:
    """Return the item indices packed into each row. Items of equal length are placed in input order."""
    rows: list[list[int]] = []
    open_rows = CapacityTree(row_length)
    for item_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        row, capacity = open_rows.take(lengths[item_idx]) or (len(rows), row_length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item_idx)
        open_rows.add(row, capacity - lengths[item_idx])
    return rows


def token_matrices(
    docs: DataFrame,
    row_length: int = 2048,
    end_token: str = "<|endoftext|>",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Encode all documents and pack them into rows of ``row_length`` ids, returning one row per matrix row.

    Each document ends with ``end_token``; null or empty text yields only that token. A document is split only if it
    exceeds a row, into full rows and a remainder. ``segments`` records the source of each piece, so every text can be
    reconstructed. Input rows are not deduplicated.

    ``input_ids`` holds little-endian unsigned 16-bit ids (32-bit if the vocabulary requires it), padded with
    ``end_token``. ``position_ids`` (16-bit) restart at 0 for every segment and are 0 on padding. ``cu_seqlens`` holds
    the cumulative segment lengths from 0 to ``n_tokens``, as expected by variable-length attention.
    """
    if not 1 <= row_length <= 2**16:
        raise ValueError(f"row_length must lie between 1 and {2**16}, not {row_length}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path, BYTE_BPE_FILE)
    tokenizer = BytePairEncoder(vocabulary.value).tokenizer
    end_id = tokenizer.token_to_id(end_token)
    if end_id is None:
        raise ValueError(f"The vocabulary has no token {end_token!r}")
    id_dtype = "<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4"

    def assign_bins(pieces: list[Piece]) -> list[list[int]]:
        return best_fit_decreasing([len(piece.ids) for piece in pieces], row_length)

    def build_row(pieces: list[Piece]) -> dict:
        lengths = [len(piece.ids) for piece in pieces]
        return {
            "input_ids": concat_and_pad(
                (piece.ids for piece in pieces), row_length, end_id, id_dtype
            ),
            "position_ids": concat_and_pad(
                map(np.arange, lengths), row_length, 0, POSITION_TYPE
            ),
            "cu_seqlens": list(accumulate(lengths, initial=0)),
        }

    split_limits = {"max_tokens": row_length, "max_loss_tokens": row_length}
    return pack_blocks(
        docs,
        vocabulary,
        assign_bins,
        build_row,
        MATRIX_COLUMNS,
        end_id=end_id,
        **split_limits,
    )


def write_matrices(df: DataFrame, path: str) -> DataFrame:
    """Write ``token_matrices`` output to a new directory, one Parquet file per matrix, and read it back."""
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_matrix_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one file's token id and position id matrices for a training data loader. The table must not be empty."""
    positions = np.frombuffer(
        b"".join(table["position_ids"].to_pylist()), POSITION_TYPE
    ).reshape(len(table), -1)
    id_bytes = b"".join(table["input_ids"].to_pylist())
    return (
        np.frombuffer(id_bytes, f"<u{len(id_bytes) // positions.size}").reshape(
            positions.shape
        ),
        positions,
    )
