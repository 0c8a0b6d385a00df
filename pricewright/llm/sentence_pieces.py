"""SentencePiece tokenisation using streaming Viterbi search, with lossless decoding."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, size, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from pricewright.llm.arrays import with_columns_evaluated_once
from pricewright.llm.batches import make_chunked_udf
from pricewright.llm.documents import select_texts
from pricewright.llm.tokens import ENCODED_BYTES, encode_by_words, broadcast_vocabulary
from pricewright.llm.viterbi import StreamingViterbi, merge_gain, unigram_gain

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
DECODE_BATCH_SIZE = 256
ROUND_TRIP_SCHEMA = (
    StructType().add("ids", ArrayType(IntegerType())).add("lossless", BooleanType())
)


class Vocabulary:
    """The vocabulary of a model with byte fallback. The SentencePiece library is only used to parse the model file."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        self.ids = {
            processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_
            for id_ in regular_ids
        }
        self.scores = {
            piece: processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("The model has pieces that span several words")

    def encoder(self) -> Callable[[str], Iterator[int]]:
        """Return a function that encodes text to token ids. BPE is detected by its integer scores (merge ranks)."""
        is_bpe = all(score.is_integer() for score in self.scores.values())
        viterbi = StreamingViterbi(
            self.ids, (merge_gain if is_bpe else unigram_gain)(self.scores)
        )
        ids = self.ids

        def encode(text: str) -> Iterator[int]:
            for piece in viterbi.segment(text):
                if piece in ids:
                    yield ids[piece]
                else:
                    yield from (self.byte_ids[byte] for byte in piece.encode())

        return encode

    def spellings(self) -> pa.Array:
        """Return a lookup array from token id to bytes. Control ids map to empty bytes."""
        id_to_bytes = {id_: piece.encode() for piece, id_ in self.ids.items()}
        id_to_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids)}
        return pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
        )


def _add_prefix_space(text: Column) -> Column:
    return when(text == "", text).otherwise(concat(lit(" "), text)).cast("binary")


def _decode_ids(ids: pa.ListArray, id_to_bytes: pa.Array) -> list[bytes | None]:
    """Decode each list of token ids to bytes. ``ids`` must not be a slice of another array."""
    pieces = pa.ListArray.from_arrays(
        ids.offsets, id_to_bytes.take(ids.values), mask=ids.is_null()
    )
    return pc.binary_join(pieces, b"").to_pylist()


class PieceCodec:
    """Column functions that encode and decode text with a SentencePiece model.

    Texts are not normalised. The standard prefix space is added to every non-empty text and removed when decoding.
    For a model without normalisation, token ids match the SentencePiece library with one exception: the library treats
    a literal U+2581 as a space, whereas this codec encodes it with byte fallback so that it round-trips.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        self._model = broadcast_vocabulary(spark, model_path, MODEL_FILE)

    def encode(self, text: Column) -> Column:
        """Encode non-null text to token ids. Viterbi paths converge between words, so each word is segmented once."""
        model = self._model

        def make_encoder() -> Callable[[list[bytes]], list[np.ndarray]]:
            encode = Vocabulary(model.value).encoder()
            return lambda chunk: [
                ids.view(np.int32) for ids in encode_by_words(chunk, encode)
            ]

        return make_chunked_udf(make_encoder, ArrayType(IntegerType()), ENCODED_BYTES)(
            _add_prefix_space(text)
        )

    def round_trip(self, text: Column) -> Column:
        """Encode non-null text to a struct of ``ids`` and ``lossless`` (whether they decode to the original bytes).

        Both steps run in one Python worker; ``decode(encode(text))`` would need two per task if the ids are retained.
        """
        model = self._model

        def make_round_trip_fn() -> Callable[[list[bytes]], list[tuple]]:
            vocabulary = Vocabulary(model.value)
            encode = vocabulary.encoder()
            id_to_bytes = vocabulary.spellings()

            def decode_in_batches(encoded: list[np.ndarray]) -> Iterator[bytes]:
                for start in range(0, len(encoded), DECODE_BATCH_SIZE):
                    ids = pa.array(
                        encoded[start : start + DECODE_BATCH_SIZE], pa.list_(pa.int32())
                    )
                    yield from _decode_ids(ids, id_to_bytes)

            def encode_and_verify(chunk: list[bytes]) -> list[tuple]:
                encoded = [ids.view(np.int32) for ids in encode_by_words(chunk, encode)]
                return [
                    (ids, decoded == original)
                    for ids, decoded, original in zip(
                        encoded, decode_in_batches(encoded), chunk
                    )
                ]

            return encode_and_verify

        return make_chunked_udf(make_round_trip_fn, ROUND_TRIP_SCHEMA, ENCODED_BYTES)(
            _add_prefix_space(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. Returns null if the array is null or contains a null.

        Control ids are skipped, invalid UTF-8 is replaced with U+FFFD, and an out-of-range id raises an error.
        """
        model = self._model

        @arrow_udf(StringType())
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_bytes = None
            for batch in batches:
                id_to_bytes = id_to_bytes or Vocabulary(model.value).spellings()
                for start in range(0, len(batch), DECODE_BATCH_SIZE):
                    decoded_bytes = _decode_ids(
                        pa.concat_arrays([batch[start : start + DECODE_BATCH_SIZE]]),
                        id_to_bytes,
                    )
                    texts = [
                        raw and raw.removeprefix(b" ").decode(errors="replace")
                        for raw in decoded_bytes
                    ]
                    yield pa.array(texts, pa.string())

        return decode_udf(ids)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenise each row and return ``doc_id``, ``ids``, ``n_pieces`` and ``lossless`` (whether the text round-trips).

    A null or empty text has no token ids.
    """
    codec = PieceCodec(docs.sparkSession, model_path)
    encoded = with_columns_evaluated_once(
        select_texts(docs), trip=codec.round_trip(col("text"))
    )
    return encoded.select(
        "doc_id",
        "trip.ids",
        size("trip.ids").cast("long").alias("n_pieces"),
        "trip.lossless",
    )
