"""Shared sequence packing utilities: partition examples into blocks, tokenise them and split them into pieces."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.llm.batches import chunk_by_weight, iter_rows
from pricewright.llm.documents import sanitise_text
from pricewright.llm.tokens import ENCODED_BYTES, BytePairEncoder

# Slightly less than a task encodes and packs at once, so a block usually fits in a single window.
BLOCK_BYTES = 0.9 * ENCODED_BYTES
EXAMPLE_OVERHEAD_BYTES = 256
SEQUENCES_PER_BATCH = 512
BLOCK_SHIFT = 32
SEQUENCE_COLUMNS = (
    "sequence_id long, n_tokens int, "
    "segments array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids. The first ``n_prompt`` are prompt tokens, masked from the loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    n_prompt: int
    ids: np.ndarray

    @property
    def n_loss(self) -> int:
        return len(self.ids) - self.n_prompt


def split_example(
    doc_id: int | None,
    ids: np.ndarray,
    n_prompt: int,
    max_tokens: int,
    max_loss_tokens: int,
) -> Iterator[Piece]:
    """Split an example into the fewest pieces that each fit an empty sequence. No token is dropped or duplicated."""
    start = 0
    while start < len(ids):
        remaining_prompt = max(n_prompt - start, 0)
        piece_ids = ids[
            start : start + min(max_tokens, remaining_prompt + max_loss_tokens)
        ]
        yield Piece(
            doc_id, start, len(ids), min(remaining_prompt, len(piece_ids)), piece_ids
        )
        start += len(piece_ids)


def concat_and_pad(
    parts: Iterable[np.ndarray], length: int, fill: int, dtype: str
) -> bytes:
    """Concatenate the arrays, right-pad to ``length`` with ``fill`` and return the raw bytes."""
    values = np.concatenate(list(parts))
    padded = np.full(length, fill, dtype)
    padded[: len(values)] = values
    return padded.tobytes()


def _partition_into_blocks(docs: DataFrame, prompt: str | None) -> DataFrame:
    """Partition examples into one block per task, sorted deterministically so that retries produce the same packing.

    The partition hash includes the id, so no source or group of duplicates is concentrated in one block. Each block
    ends with a partially filled sequence, so for a small corpus the block count scales with the square root of its
    size to balance padding against parallelism.
    """
    prompts, texts = (
        column.cast("binary")
        for column in (sanitise_text(prompt) if prompt else lit(""), sanitise_text())
    )
    examples = docs.select(
        col("doc_id").cast("long"), prompts.alias("prompt"), texts.alias("text")
    )
    example_bytes = (
        octet_length("prompt").cast("long")
        + octet_length("text")
        + EXAMPLE_OVERHEAD_BYTES
    )
    total_bytes = examples.agg(F.sum(example_bytes)).first()[0] or 1
    n_blocks = math.ceil(max(math.sqrt(total_bytes / 2**20), total_bytes / BLOCK_BYTES))
    with_block = examples.select(
        pmod(F.hash(*examples.columns), lit(n_blocks)).alias("block"), "*"
    )
    return with_block.repartitionById(n_blocks, "block").sortWithinPartitions(
        *examples.columns
    )


def _build_sequence_metadata(sequence_id: int, pieces: list[Piece]) -> dict:
    segments, offset = [], 0
    for piece in pieces:
        segments.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {"sequence_id": sequence_id, "n_tokens": offset, "segments": segments}


def pack_blocks(
    docs: DataFrame,
    vocabulary: Broadcast,
    place: Callable[[list[Piece]], list[list[int]]],
    collate: Callable[[list[Piece]], dict],
    columns: str,
    *,
    end_id: int,
    max_tokens: int,
    max_loss_tokens: int,
    prompt: str | None = None,
) -> DataFrame:
    """Return one row per packed sequence, with ``SEQUENCE_COLUMNS`` and the extra ``columns`` built by ``collate``.

    Each example consists of its prompt tokens, its text tokens and ``end_id``. ``place`` takes a bounded window of
    pieces and returns their indices grouped by sequence. Texts are shuffled once; token ids are never shuffled.
    ``sequence_id`` holds the block number in its upper 32 bits and a zero-based counter in its lower 32 bits.
    """
    schema = StructType.fromDDL(f"{SEQUENCE_COLUMNS}, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def encode_and_split(rows: list[list], encoder: BytePairEncoder) -> Iterator[Piece]:
        _, doc_ids, prompts, texts = zip(*rows)
        for doc_id, prompt_ids, text_ids in zip(
            doc_ids, encoder.encode(prompts), encoder.encode(texts)
        ):
            ids = np.concatenate([prompt_ids, text_ids, np.uint32([end_id])])
            yield from split_example(
                doc_id, ids, len(prompt_ids), max_tokens, max_loss_tokens
            )

    def build_sequences(block_id: int, rows: Iterable[list]) -> Iterator[dict]:
        sequence_ids = count(block_id << BLOCK_SHIFT)
        encoder = BytePairEncoder(vocabulary.value)
        for chunk in chunk_by_weight(
            rows,
            lambda row: sum(map(len, row[2:])) + EXAMPLE_OVERHEAD_BYTES,
            ENCODED_BYTES,
        ):
            window = list(encode_and_split(chunk, encoder))
            for indices in place(window):
                pieces = [window[index] for index in indices]
                yield _build_sequence_metadata(next(sequence_ids), pieces) | collate(
                    pieces
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            for chunk in chunk_by_weight(
                build_sequences(block_id, rows), lambda _: 1, SEQUENCES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return _partition_into_blocks(docs, prompt).mapInArrow(pack_partition, schema)
