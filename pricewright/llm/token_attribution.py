"""Per-section token counts that sum to the document's token count.

Encoding sections separately would produce different tokens from those the model sees. Instead, each document is
encoded once and its token spans are joined to its section spans. Both are sorted, so this is a merge join within each
task and tokens are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, split, transform, when, zip_with

from pricewright.llm.arrays import bind, record, prefix_scan
from pricewright.llm.batches import chunk_by_weight, weigh_text
from pricewright.llm.documents import sanitise_text
from pricewright.llm.tokens import (
    BYTE_BPE_FILE,
    ENCODED_BYTES,
    BytePairEncoder,
    broadcast_vocabulary,
)

ATTRIBUTION_RULES = ("most", "first", "last")
SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
RESULT_SCHEMA = (
    "doc_id long, section_no int, name string, start long, end long, "
    "n_tokens long, n_crossing long, token_share double, doc_tokens long"
)


def split_paragraphs(text: Column) -> Column:
    """Return one section per non-empty line, excluding line breaks. The first is named ``lead``, the rest ``body``."""

    def to_section(span: Column, index: Column) -> Column:
        return record(
            name=when(index == 0, "lead").otherwise("body"),
            start=span["start"],
            end=span["end"],
        )

    def build_sections(lines: Column) -> Column:
        next_starts = prefix_scan(
            transform(lines, lambda line: length(line) + 1),
            lambda left, right: left + right,
        )
        spans = zip_with(
            lines,
            next_starts,
            lambda line, next_start: record(
                start=next_start - 1 - length(line), end=next_start - 1
            ),
        )
        return transform(
            F.filter(spans, lambda span: span["end"] > span["start"]), to_section
        )

    return bind(split(text, "\n"), build_sections)


def token_spans(text: bytes, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets in code points. A character split across tokens is included in each span."""
    byte_ends = np.cumsum(byte_lengths)
    cumulative_chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return (
        cumulative_chars[byte_ends - byte_lengths] - 1,
        cumulative_chars[byte_ends - 1],
    )


def _find_overlaps(
    token_offsets: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Interval-join tokens to sections. Return token index, section index and overlap length per overlapping pair."""
    token_starts, token_ends = token_offsets
    first_token_idx = np.searchsorted(token_ends, starts, "right")
    counts = np.where(
        ends > starts, np.searchsorted(token_starts, ends, "left") - first_token_idx, 0
    )
    section_idx = np.repeat(np.arange(len(starts)), counts)
    token_idx = (
        np.arange(len(section_idx))
        + (first_token_idx - np.cumsum(counts) + counts)[section_idx]
    )
    overlap_chars = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    return token_idx, section_idx, overlap_chars


def allocate_tokens(
    token_offsets: tuple[np.ndarray, np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> np.ndarray:
    """Return a matrix with rows ``n_tokens``, ``n_crossing`` and ``token_share``.

    There is one column per section, plus a final column for tokens outside all sections.
    """
    token_idx, section_idx, overlap_chars = _find_overlaps(token_offsets, starts, ends)
    token_lengths = (token_offsets[1] - token_offsets[0])[token_idx]
    n_columns = len(starts) + 1
    sections_per_token = np.bincount(token_idx, minlength=len(token_offsets[0]))
    is_assigned = sections_per_token[token_idx] == 1
    ambiguous_pairs = np.flatnonzero(~is_assigned)
    if len(ambiguous_pairs):
        candidate_starts = starts[section_idx[ambiguous_pairs]]
        sort_key = {
            "most": -overlap_chars[ambiguous_pairs],
            "first": candidate_starts,
            "last": -candidate_starts,
        }[rule]
        ranked_pairs = ambiguous_pairs[
            np.lexsort((candidate_starts, sort_key, token_idx[ambiguous_pairs]))
        ]
        is_assigned[ranked_pairs[np.diff(token_idx[ranked_pairs], prepend=-1) > 0]] = (
            True
        )
    total_overlap = np.bincount(token_idx, overlap_chars)[token_idx]
    weights = (
        is_assigned,
        is_assigned & (overlap_chars < token_lengths),
        overlap_chars / np.maximum(total_overlap, token_lengths),
    )
    metrics = np.array(
        [np.bincount(section_idx, weight, n_columns) for weight in weights], float
    )
    metrics[[0, 2], -1] = len(sections_per_token) - metrics[[0, 2]].sum(axis=1)
    return metrics


def _build_result_batch(
    batch: pa.RecordBatch, metrics: list[np.ndarray]
) -> pa.RecordBatch:
    rows_per_doc = np.array([doc_metrics.shape[1] for doc_metrics in metrics])
    doc_idx = np.repeat(np.arange(len(rows_per_doc)), rows_per_doc)
    section_no = (
        np.arange(len(doc_idx)) - (np.cumsum(rows_per_doc) - rows_per_doc)[doc_idx]
    )
    is_unassigned = section_no == rows_per_doc[doc_idx] - 1
    sections = (
        batch["sections"]
        .flatten()
        .take(pa.array(np.arange(len(doc_idx)) - doc_idx, mask=is_unassigned))
    )
    n_tokens, n_crossing, token_share = np.concatenate(metrics, axis=1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section_no": pa.array(section_no, pa.int32(), mask=is_unassigned),
            **dict(zip(("name", "start", "end"), sections.flatten())),
            "n_tokens": n_tokens.astype(np.int64),
            "n_crossing": n_crossing.astype(np.int64),
            "token_share": token_share,
            "doc_tokens": np.bincount(doc_idx, n_tokens).astype(np.int64)[doc_idx],
        }
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "most",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per section, plus one per document with a null ``section_no`` for tokens outside all sections.

    ``sections`` is an array of (name, start, end) in code points, end-exclusive, and defaults to ``split_paragraphs``.
    Sections may leave gaps, overlap and appear in any order. A null array means no sections, and a section that is
    empty or has a null offset gets no tokens. Null or empty text yields zero counts.

    A token that overlaps several sections is assigned to one by ``rule``: the section with ``most`` of its characters,
    the one that starts ``first``, or the one that starts ``last``. Ties go to the earlier start, then to the lower
    array index, so ``n_tokens`` sums to ``doc_tokens``. ``n_crossing`` counts a section's tokens that cross its
    boundaries, and ``token_share`` is its token count when boundary-crossing tokens are prorated by characters instead.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path, BYTE_BPE_FILE)

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in filter(len, batches):
            if encoder is None:
                encoder = BytePairEncoder(vocabulary.value)
                byte_lengths = encoder.byte_lengths()
            _, *bounds = batch["sections"].flatten().flatten()
            spans = np.stack(
                [
                    bounds[0].fill_null(2**62).to_numpy(),
                    bounds[1].fill_null(0).to_numpy(),
                ]
            )
            spans_by_doc = np.split(
                spans,
                np.cumsum(batch["sections"].value_lengths().fill_null(0))[:-1],
                axis=1,
            )
            chunks = chunk_by_weight(
                (text.as_py() for text in batch["text"]), weigh_text, ENCODED_BYTES
            )
            encoded = (
                pair for chunk in chunks for pair in zip(chunk, encoder.encode(chunk))
            )
            token_offsets = (
                token_spans(text, byte_lengths[ids]) for text, ids in encoded
            )
            yield _build_result_batch(
                batch,
                [
                    allocate_tokens(offsets, *doc_spans, rule)
                    for offsets, doc_spans in zip(token_offsets, spans_by_doc)
                ],
            )

    sections_col = (
        split_paragraphs(sanitise_text()) if sections is None else sections
    ).cast(SECTIONS_SCHEMA)
    input_df = docs.select(
        col("doc_id").cast("long"), sanitise_text().cast("binary"), sections_col
    )
    return input_df.toDF("doc_id", "text", "sections").mapInArrow(
        attribute_partition, RESULT_SCHEMA
    )
