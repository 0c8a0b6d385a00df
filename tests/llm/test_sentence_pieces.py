import io
import math
from functools import cache
from itertools import cycle, islice, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from pricewright.llm import jobs
from pricewright.llm.sentence_pieces import (
    MODEL_FILE,
    PieceCodec,
    Vocabulary,
    encode_pieces,
)
from pricewright.llm.viterbi import StreamingViterbi, merge_gain, unigram_gain
from tests import shop
from tests.llm import corpus


@pytest.fixture(scope="module")
def library(vocabulary_dir) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(vocabulary_dir / MODEL_FILE))


@pytest.fixture(scope="module")
def encode(vocabulary_dir):
    return Vocabulary((vocabulary_dir / MODEL_FILE).read_bytes()).encoder()


@settings(max_examples=400)
@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=5), st.floats(-9, -1)),
    st.text("abc", max_size=60),
)
def test_streaming_viterbi_finds_optimal_segmentation(generated_scores, text):
    scores = dict.fromkeys("abc", -4.0) | generated_scores

    @cache
    def best_score(rest: str) -> float:
        candidates = [
            score + best_score(rest[len(piece) :])
            for piece, score in scores.items()
            if rest.startswith(piece)
        ]
        return max(candidates, default=0.0)

    pieces = list(StreamingViterbi(scores, unigram_gain(scores)).segment(text))
    assert "".join(pieces) == text
    assert math.fsum(map(scores.get, pieces)) == pytest.approx(best_score(text))


def test_unconverged_paths_are_resolved_at_end_of_input():
    scores = {"a": -9.0, "b": -99.0, "aa": -1.0, "ab": -1.0, "ba": -1.0}
    viterbi = StreamingViterbi(scores, unigram_gain(scores))
    assert list(viterbi.segment("ab" * 50_000)) == ["ab"] * 50_000


@settings(max_examples=400)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-5, 0)),
    st.text("abc", max_size=40),
)
def test_merge_gain_segmentation_matches_reference_bpe(priorities, text):
    symbols = list(text)
    while merges := [
        (-priorities[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in priorities
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert (
        list(StreamingViterbi(priorities, merge_gain(priorities)).segment(text))
        == symbols
    )


def test_encoder_has_bounded_lookahead_on_infinite_input_without_spaces(
    encode, library
):
    consumed = io.StringIO()
    stream = (
        character
        for character in cycle("".join(corpus.words(1, 50)))
        if consumed.write(character)
    )
    emitted_chars = 0
    for id_ in islice(encode(stream), 2000):
        emitted_chars += len(library.id_to_piece(id_))
        assert consumed.tell() - emitted_chars <= 32


@settings(deadline=None, max_examples=400)
@given(
    st.text(st.sampled_from("   \n\0=.-thea🌫"))
    | st.text().filter(lambda text: "▁" not in text)
)
def test_ids_match_sentencepiece(encode, library, text):
    assert list(encode(text and " " + text)) == library.encode(text)


def test_edge_case_texts_round_trip(awkward, library):
    for row, (doc_id, text) in zip(
        encode_pieces(awkward).collect(), corpus.EDGE_CASE_DOCS, strict=True
    ):
        assert (row.doc_id, row.n_pieces, row.lossless) == (doc_id, len(row.ids), True)
        assert row.ids == library.encode(text or "") or (
            "▁" in text and library.decode(row.ids) == text
        )


def test_job_is_lossless_and_matches_sentencepiece(
    spark, larger_sample_dir, sample_texts, library
):
    actual = jobs.sentence_piece_ids(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.ids for row in actual if row.lossless} == {
        doc_id: library.encode(text) for doc_id, text in sample_texts.items()
    }


def test_decode_skips_control_ids_and_replaces_invalid_utf8(spark, library):
    ids = [
        [library.bos_id(), *library.encode("a  b"), library.eos_id()],
        [library["<0xC3>"]],
        [],
        None,
        [None],
    ]
    ids_df = shop.table(spark, "ids array<int>", *zip(ids))
    decoded = ids_df.select(PieceCodec(spark).decode(col("ids"))).collect()
    assert [text for (text,) in decoded] == ["a  b", "�", "", None, None]


def test_empty_input_returns_no_rows(no_documents):
    assert encode_pieces(no_documents).collect() == []
