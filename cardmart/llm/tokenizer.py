"""Tokenize text with a pretrained tokenizer, using a per-worker pre-token cache.

Texts are split into pre-tokens at each space that follows a visible character. Common tokenizers never merge across
these boundaries, so a text's token IDs are the concatenation of its pre-tokens' IDs. Most pre-tokens repeat, and only
cache misses are sent to the tokenizer library.
"""

from __future__ import annotations

import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from cardmart.llm.words import (
    character_class,
    code_points,
    offsets,
    split_utf8_buffer,
    to_strings,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BYTES = 96 * 2**20
CACHE_ENTRY_OVERHEAD = 128
# Maximum pre-tokens per tokenizer call, and per concatenated input where concatenation is safe.
CALL_SIZE = 4096
JOIN_SIZE = 32

SPACE = ord(" ")
# Whitespace, control characters and the SentencePiece space marker (U+2581).
SEPARATOR_PATTERN = r"[\s\x00-\x20▁]"
VALIDATION_TEXT = " It's 2 in the  morning,\n of the year 1999 \t\n\nà côté . New York "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Base encoder that splits texts into pre-tokens and caches their token IDs, up to `cache_bytes`."""

    added_tokens: Sequence[str] = ()

    def __init__(self, cache_bytes: int = CACHE_BYTES):
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0
        self._cache_limit = cache_bytes

    @abstractmethod
    def encode_whole(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode each text directly with the tokenizer library, without adding special tokens."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's offsets into them."""
        pretokens, text_offsets = self.split(texts)
        dict_encoded = pc.dictionary_encode(pretokens)
        packed_ids = pa.array(
            self.lookup(dict_encoded.dictionary), pa.large_binary()
        ).take(dict_encoded.indices)
        _, byte_offsets, content = packed_ids.buffers()
        text_offsets = (
            np.frombuffer(byte_offsets, np.int64)[text_offsets]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(content, TOKEN_ID_DTYPE, text_offsets[-1]), text_offsets

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens and each text's offsets into them."""
        _, byte_offsets, content = pa.concat_arrays(
            [texts.cast(pa.large_string())]
        ).buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(texts) + 1)
        content = np.frombuffer(content, np.uint8, byte_offsets[-1])

        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._separable(content[:-1], content[1:])
        is_boundary[_find_multibyte_separator_ends(content)] = False
        is_boundary[byte_offsets[byte_offsets > 0] - 1] = False
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_utf8_buffer(content, boundaries), boundaries.searchsorted(
            byte_offsets
        )

    def lookup(self, pretokens: pa.Array) -> list[bytes]:
        """Return packed token IDs for distinct pre-tokens, encoding and caching any misses."""
        keys = to_strings(pretokens)
        values = list(map(self._cache.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for batch_start in range(0, len(miss_indices), CALL_SIZE):
            batch_indices = miss_indices[batch_start : batch_start + CALL_SIZE]
            new_keys = [keys[index] for index in batch_indices]
            ids, bounds = self._encode_new(new_keys)
            packed = ids.tobytes()
            bounds = (bounds * TOKEN_ID_DTYPE.itemsize).tolist()
            for index, key, start, end in zip(
                batch_indices, new_keys, bounds, bounds[1:]
            ):
                values[index] = self._cache[key] = packed[start:end]
            self._cached_bytes += (
                sum(map(len, new_keys))
                + len(packed)
                + CACHE_ENTRY_OVERHEAD * len(new_keys)
            )
        self._evict()
        return values

    def _separable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs between which a text can be split."""
        return (right == SPACE) & (left > SPACE)

    def _encode_new(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_encodings(self.encode_whole(pretokens))

    def _evict(self) -> None:
        """Shrink a full cache to 90% of its limit in LIFO order, since frequent pre-tokens are cached early."""
        if self._cached_bytes > self._cache_limit:
            while self._cached_bytes > 0.9 * self._cache_limit:
                key, value = self._cache.popitem()
                self._cached_bytes -= len(key) + len(value) + CACHE_ENTRY_OVERHEAD


class JsonEncoder(Encoder):
    """Encoder backed by the Hugging Face `tokenizers` library."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, cache_bytes: int = CACHE_BYTES):
        super().__init__(cache_bytes)
        self._library = tokenizer
        self.added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encode_whole(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class ByteLevelEncoder(JsonEncoder):
    """Encoder for tokenizers that split only on the byte-level regex and preserve the input bytes.

    The regex also splits at newlines and at punctuation after a word, which reduces cache misses. Misses can be
    concatenated before encoding, which is a third faster; token byte lengths recover the pre-token boundaries.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer, cache_bytes: int = CACHE_BYTES):
        super().__init__(tokenizer, cache_bytes)
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            tokenizer.token_to_id(token): len(token.encode())
            for token in self.added_tokens
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def _separable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at_whitespace = ((right == SPACE) | (right == ord("\n"))) & (left > SPACE)
        return at_whitespace | ((right == ord(".")) | (right == ord(","))) & (
            left >= ord("a")
        ) & (left <= ord("z"))

    def _encode_new(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks: list[list[str]] = [[]]
        for pretoken in pretokens:
            if pretoken[0] not in " \n" or len(chunks[-1]) == JOIN_SIZE:
                chunks.append([])
            chunks[-1].append(pretoken)
            if pretoken[-1].isspace():
                chunks.append([])
        ids, _ = _flatten_encodings(
            self.encode_whole(["".join(chunk) for chunk in chunks])
        )
        return ids, offsets(self._token_bytes[ids]).searchsorted(
            offsets([len(text.encode()) for text in pretokens])
        )


def json_encoder(content: bytes, cache_bytes: int = CACHE_BYTES) -> JsonEncoder:
    """Build an encoder from a `.json` tokenizer file, with truncation and padding disabled."""
    # Spark already runs one task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (ByteLevelEncoder if is_byte_level else JsonEncoder)(tokenizer, cache_bytes)


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece `.model` file. SentencePiece prepends a space to every non-empty text."""

    def __init__(self, content: bytes, cache_bytes: int = CACHE_BYTES):
        super().__init__(cache_bytes)
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode_whole(self, texts: Sequence[str]) -> list[list[int]]:
        return self._library.encode(list(texts), num_threads=1)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return super().split(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )

    def _encode_new(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return super()._encode_new([pretoken[1:] for pretoken in pretokens])


ENCODERS = {".json": json_encoder, ".model": SentencePieceEncoder}

_encoder_cache: dict[str, Encoder] = {}


class BroadcastTokenizer:
    """Reads a vocabulary file once and broadcasts it, so executors do not need a local copy.

    Raises ValueError if encoding a sample text by pre-token gives different IDs than encoding it whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        vocab_file = Path(path)
        if vocab_file.suffix not in ENCODERS:
            raise ValueError(f"{path}: expected one of {', '.join(ENCODERS)}")
        content = vocab_file.read_bytes()
        self._kind = ENCODERS[vocab_file.suffix]
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)
        encoder = self.encoder()
        sample_text = VALIDATION_TEXT + " ".join(encoder.added_tokens)
        if (
            encoder.encode(pa.array([sample_text]))[0].tolist()
            != encoder.encode_whole([sample_text])[0]
        ):
            raise ValueError(
                f"{path}: this tokenizer's ids depend on text beyond a space"
            )

    def encoder(self) -> Encoder:
        """Return the process-local encoder, which is reused across tasks to keep its cache warm."""
        encoder = _encoder_cache.get(self._digest)
        if encoder is None:
            _encoder_cache.clear()
            encoder = _encoder_cache[self._digest] = self._kind(self._content.value)
        return encoder


def _flatten_encodings(encodings: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    token_offsets = offsets(list(map(len, encodings)))
    return (
        np.fromiter(chain.from_iterable(encodings), TOKEN_ID_DTYPE, token_offsets[-1]),
        token_offsets,
    )


def _find_multibyte_separator_ends(content: np.ndarray) -> np.ndarray:
    """Return the byte offset just after each multibyte separator character."""
    non_ascii_indices = np.flatnonzero(content >= 0x80)
    is_last_byte = np.roll(content[non_ascii_indices] >= 0xC0, -1)
    is_separator = character_class(SEPARATOR_PATTERN).take(
        code_points(content[non_ascii_indices].tobytes().decode())
    )
    return non_ascii_indices[is_last_byte][is_separator] + 1
