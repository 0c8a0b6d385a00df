"""Tests that sequence packing preserves all tokens, respects its limits and matches the reference algorithms."""

import random
import sys
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import jobs, packing
from pricewright.llm.token_matrices import (
    read_matrix_arrays,
    best_fit_decreasing,
    token_matrices,
    write_matrices,
)
from pricewright.llm.tokens import BYTE_BPE_FILE, BytePairEncoder
from pricewright.llm.vector_packing import (
    SequenceLimits,
    dot_product_packing,
    pack_examples,
)
from tests import shop
from tests.llm import corpus

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def encoder(vocabulary_dir) -> BytePairEncoder:
    return BytePairEncoder((vocabulary_dir / BYTE_BPE_FILE).read_bytes())


def count_packed_tokens(rows, dtype: str) -> Counter:
    """Count each (doc_id, position, token ID) in the packed rows, asserting that their segments are contiguous."""
    counts = Counter()
    for row in rows:
        ids = np.frombuffer(row.input_ids, dtype).tolist()
        bounds = list(
            accumulate((segment.length for segment in row.segments), initial=0)
        )
        assert bounds == [segment.offset for segment in row.segments] + [row.n_tokens]
        for doc_id, start, length, _, offset in row.segments:
            counts.update((doc_id, start + i, ids[offset + i]) for i in range(length))
    return counts


def count_expected_tokens(rows, tokenizer, eos_token_id: int) -> Counter:
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, eos_token_id])
        for doc_id, text in rows
    ]
    return Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(st.sampled_from("  \n\t\x1c\x85\xa0\u2003\u3000'sa1.,é霧🌫"))
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_tokenizer_treats_all_isalpha_characters_as_letters(tokenizer):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode))))
    assert len(tokenizer.pre_tokenizer.pre_tokenize_str(letters)) == 1


def test_rejects_non_byte_level_tokenizer(vocabulary_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder((vocabulary_dir / "word_bpe_49k.json").read_bytes())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    row_length, lengths = case
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in bin_loads if load + length <= row_length]
        if feasible_loads:
            bin_loads[bin_loads.index(max(feasible_loads))] += length
        else:
            bin_loads.append(length)
    rows = best_fit_decreasing(lengths, row_length)
    assert sorted(item for row in rows for item in row) == list(range(len(lengths)))
    assert sorted(sum(lengths[item] for item in row) for row in rows) == sorted(
        bin_loads
    )


def test_matrices_contain_each_token_once_and_split_only_oversized_documents(
    awkward, tokenizer
):
    rows = token_matrices(awkward, row_length=300).collect()
    assert count_packed_tokens(rows, "<u2") == count_expected_tokens(
        corpus.EDGE_CASE_DOCS, tokenizer, EOS_TOKEN_ID
    )
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        positions = [i for segment in row.segments for i in range(segment.length)]
        assert np.frombuffer(row.position_ids, "<u2").tolist() == positions + [0] * (
            300 - row.n_tokens
        )
        assert np.frombuffer(row.input_ids, "<u2")[row.n_tokens :].tolist() == [
            EOS_TOKEN_ID
        ] * (300 - row.n_tokens)
        assert row.cu_seqlens == [segment.offset for segment in row.segments] + [
            row.n_tokens
        ]
        assert all(
            segment.length == min(300, segment.doc_tokens - segment.start)
            for segment in row.segments
        )


def test_written_matrices_decode_to_original_texts(
    spark, larger_sample_dir, sample_texts, tokenizer, tmp_path
):
    result_df = jobs.write_token_matrices(spark, larger_sample_dir, str(tmp_path))
    chunks_by_doc = {doc_id: {} for doc_id in sample_texts}
    for table in map(pq.read_table, tmp_path.glob("token_matrices/*.parquet")):
        ids, positions = read_matrix_arrays(table)
        assert ids.shape == positions.shape == (len(table), 2048)
        for row, segments in zip(ids.tolist(), table["segments"].to_pylist()):
            for segment in segments:
                chunks_by_doc[segment["doc_id"]][segment["start"]] = row[
                    segment["offset"] :
                ][: segment["length"]]
    for doc_id, chunks in chunks_by_doc.items():
        assert (
            tokenizer.decode(
                [id_ for start in sorted(chunks) for id_ in chunks[start]][:-1]
            )
            == sample_texts[doc_id]
        )
    assert result_df.agg({"n_tokens": "avg"}).first()[0] > 0.98 * 2048
    with pytest.raises(Exception, match="already exists"):
        write_matrices(result_df, str(tmp_path / "token_matrices"))


@given(
    st.lists(
        st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)),
        min_size=1,
        max_size=40,
    )
)
def test_packing_greedily_selects_feasible_item_with_largest_dot_product(demands):
    capacity = np.array([16, 4, 8])
    normalized_demands = np.array(demands) / capacity
    pending = set(range(len(demands)))
    for items in dot_product_packing(demands, capacity):
        remaining_capacity = np.ones(3)
        for item in items:
            feasible_items = [
                i for i in pending if all(normalized_demands[i] <= remaining_capacity)
            ]
            scores = {
                i: normalized_demands.mean(axis=0)
                * normalized_demands[i]
                @ remaining_capacity
                for i in feasible_items
            }
            assert scores[item] == pytest.approx(max(scores.values()))
            pending.remove(item)
            remaining_capacity -= normalized_demands[item]
        assert not any(
            all(normalized_demands[i] <= remaining_capacity) for i in pending
        )
    assert not pending


def test_instruction_packing_respects_limits_and_preserves_loss_masks(spark, tokenizer):
    # The prompts and answers are synthetic.
    rng = random.Random(3)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    examples = [
        (
            n,
            corpus.generate_text(n, rng.choice([0, 2, 9, 50])),
            corpus.generate_text(-n, rng.randint(0, 15)),
        )
        for n in range(150)
    ]
    examples.append((150, None, None))
    examples_df = shop.table(
        spark, "doc_id long, question string, text string", *examples
    )
    rows = pack_examples(examples_df, limits, prompt="question").collect()

    prompts, answers = (
        {row[0]: tokenizer.encode(row[col_idx] or "").ids for row in examples}
        for col_idx in (1, 2)
    )
    expected = Counter(
        (n, *token)
        for n in prompts
        for token in enumerate([*prompts[n], *answers[n], 0])
    )
    assert count_packed_tokens(rows, "<u4") == expected
    for row in rows:
        mask = [
            pos >= len(prompts[s.doc_id])
            for s in row.segments
            for pos in range(s.start, s.start + s.length)
        ]
        padded_length = row.n_tokens if row.n_tokens in (1, 2, 4, 8, 16, 32, 64) else 96
        assert (row.loss_mask, row.n_loss_tokens) == (
            bytes(mask).ljust(padded_length, b"\0"),
            sum(mask),
        )
        assert len(row.input_ids) == 4 * padded_length
    assert (
        tuple(
            np.max(
                [(row.n_tokens, len(row.segments), row.n_loss_tokens) for row in rows],
                axis=0,
            )
        )
        == limits
    )


def test_packing_is_independent_of_partitioning_and_row_order(awkward, tokenizer):
    rows = pack_examples(awkward).collect()
    assert count_packed_tokens(rows, "<u4") == count_expected_tokens(
        corpus.EDGE_CASE_DOCS, tokenizer, 0
    )
    assert pack_examples(awkward.repartition(5)).collect() == rows


def test_block_spanning_multiple_windows_preserves_all_tokens(
    awkward, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "ENCODED_BYTES", 1)
    rows = pack_examples(awkward).collect()
    assert {len(row.segments) for row in rows} == {1} and len(
        {row.sequence_id for row in rows}
    ) == len(rows)
    assert count_packed_tokens(rows, "<u4") == count_expected_tokens(
        corpus.EDGE_CASE_DOCS, tokenizer, 0
    )


def test_packed_segments_have_correct_checksums_and_low_padding(
    spark, larger_sample_dir, sample_texts, tokenizer
):
    segments_pdf = (
        jobs.packed_pieces(spark, larger_sample_dir).toPandas().sort_values("start")
    )
    assert set(segments_pdf.doc_id) == set(sample_texts)
    for doc_id, doc_pdf in segments_pdf.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(sample_texts[doc_id]).ids, 0], "<u4")
        assert [*doc_pdf.start, len(ids)] == list(
            accumulate(doc_pdf.length, initial=0)
        ) and set(doc_pdf.doc_tokens) == {len(ids)}
        assert list(doc_pdf.ids_crc32) == [
            zlib.crc32(chunk) for chunk in np.split(ids, doc_pdf.start.iloc[1:])
        ]
    sequence_lengths = segments_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 1024 and sequence_lengths.mean() > 0.98 * 1024


@pytest.mark.parametrize("pack", [token_matrices, pack_examples])
def test_empty_input_returns_no_sequences(no_documents, pack):
    assert pack(no_documents).collect() == []
