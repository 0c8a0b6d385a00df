"""Tokenize texts with a pretrained vocabulary, encoding each distinct word only once."""

import codecs
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricewright.llm.batches import ROWS_PER_BATCH, chunk_by_weight, weigh_text

BYTE_BPE_FILE = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20
# Larger batches deduplicate more words, but encoding needs about six times the batch size in memory.
ENCODED_BYTES = 32 << 20
SPACE = ord(" ")
# True for UTF-8 leading bytes that cannot start a whitespace character in any script.
IS_VISIBLE_START_BYTE = ~np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a vocabulary file, by default from ``TOKENIZER_DIR``, so that executors need no local copy."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{file} has more than {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return spark.sparkContext.broadcast(file.read_bytes())


def _split_words(texts: Sequence[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words with their leading space, and each text's first word index followed by the total word count."""
    buffer = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(buffer, np.uint8)
    is_word_start = np.zeros(len(buffer) + 1, bool)
    before_space_idx = np.flatnonzero(data[1:-1] == SPACE)
    is_word_start[1:][before_space_idx] = (
        data[before_space_idx] != SPACE
    ) & IS_VISIBLE_START_BYTE[data[2:][before_space_idx]]
    is_word_start[text_offsets - 1], is_word_start[text_offsets] = False, True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(buffer)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _encode_words(
    words: pa.StringArray, encode: Callable[[str], Iterable[int]]
) -> pa.ListArray:
    order = pc.sort_indices(words)
    ids, offsets = array("I"), array("i", [0])
    for start in range(0, len(words), ROWS_PER_BATCH):
        for word in words.take(order[start : start + ROWS_PER_BATCH]).to_numpy(
            zero_copy_only=False
        ):
            ids.extend(encode(word))
            offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
        pc.sort_indices(order)
    )


def encode_by_words(
    texts: Sequence[bytes], encode: Callable[[str], Iterable[int]]
) -> list[np.ndarray]:
    """Return the token ids of each UTF-8 text, calling ``encode`` once per distinct word in sorted order.

    Texts are split only before a single space followed by a visible character, a boundary that no token crosses.
    """
    if not texts:
        return []
    words, text_offsets_by_chunk = zip(
        *map(_split_words, chunk_by_weight(texts, weigh_text))
    )
    words = pa.concat_arrays(words).dictionary_encode()
    ids_by_word = _encode_words(words.dictionary, encode)
    remaining_indices = words.indices
    encoded = []
    for text_offsets in text_offsets_by_chunk:
        ids = ids_by_word.take(remaining_indices[: text_offsets[-1]])
        remaining_indices = remaining_indices[text_offsets[-1] :]
        encoded += np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )
    return encoded


class BytePairEncoder:
    """A byte-level BPE tokenizer. It adds no special tokens and treats any in the input as plain text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or self.tokenizer.normalizer is not None:
            raise ValueError(
                "The tokenizer must be byte-level, without a normaliser or a prefix space"
            )
        self._split, self._merge = (
            pre_tokenizer.pre_tokenize_str,
            self.tokenizer.model.tokenize,
        )

    def _encode_word(self, word: str) -> list[int]:
        stem = word.rstrip(".,")
        if stem.startswith(" ") and stem[1:].isalpha():
            # Fast path: typical words can skip pre-tokenization, which is slower than the BPE merges.
            parts = (
                codecs.charmap_decode(stem.encode(), "strict", BYTE_TO_UNICODE)[0],
                word[len(stem) :],
            )
        else:
            parts = [part for part, _ in self._split(word)]
        return [token.id for part in parts if part for token in self._merge(part)]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return encode_by_words(texts, self._encode_word)

    def byte_lengths(self) -> np.ndarray:
        """Return each token's length in bytes, indexed by id. Vocabulary entries use one character per byte."""
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths
