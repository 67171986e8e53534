"""Tokenize text inside Spark tasks using the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, compress
from operator import not_
from pathlib import Path
from string import ascii_letters
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coverledger.llm.arrays import to_binary, from_binary
from coverledger.llm.word_cache import WordCache

# DataFrames store token ids as a binary column of packed values of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64
# Standalone delimiter word inserted between the words encoded in a single call.
_SEPARATOR = b" ~"

# The leading byte of every whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_WORD_START_PATTERN = re.compile(b" [^%b]" % _WHITESPACE_LEAD_BYTES)
_MAY_BE_SPACE = np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?"))

_PROBE_TEXT = " One of the  best,\tit's 1 000.5 (é à) \n\n in a   row . I 'm <|endoftext|> so  far  "


class Encoder:
    """Encodes texts with a ``tokenizer.json`` file, appending the EOS id ``end_id`` to each.

    Most tokenizers never produce a token that crosses a word boundary, so each distinct word can be
    encoded once and cached, which gives the same ids several times faster. The encoder falls back
    to whole texts if the tokenizer does not split on spaces, or if word-by-word encoding changes
    the result for a probe text.

    Special token strings in a text are encoded as special tokens (the library default) unless
    ``special_as_text`` is set.

    The file is broadcast, so executors do not need a local copy. Each worker stores its tokenizer
    and cache on its copy of the broadcast value and reuses them across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        end_id: int,
        *,
        special_as_text: bool = False,
    ):
        self.end_id = end_id
        self._special_as_text = special_as_text
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(
                definition=Path(path).read_text("utf-8"), tokenizer=None, cache=None
            )
        )
        self.greatest_id = max(end_id, *self._tokenizer.get_vocab().values())

        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("of the")) > 1
        )
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_word &= (
            probe_ids[:-1].tobytes() == self._encode_anew([_PROBE_TEXT.encode()])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an EOS id after each text, and text offsets."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()

        eos = pa.array([array("I", [self.end_id]).tobytes()])
        encoded = pa.concat_arrays(
            [self._cache.look_up(words.dictionary, self._encode_words), eos]
        )
        word_offsets = np.searchsorted(boundaries, text_offsets)
        indices_with_eos = np.insert(
            words.indices.to_numpy(), word_offsets[1:], len(encoded) - 1
        )
        token_ids, offsets = from_binary(
            encoded.cast(pa.large_binary()).take(indices_with_eos), TOKEN_ID_DTYPE
        )
        return token_ids, offsets[word_offsets + np.arange(len(word_offsets))]

    @property
    def _tokenizer(self) -> Tokenizer:
        state = self._shared.value
        if state.tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.tokenizer = Tokenizer.from_str(state.definition)
            state.tokenizer.encode_special_tokens = self._special_as_text
            state.tokenizer.no_truncation()
            state.tokenizer.no_padding()
        return state.tokenizer

    @property
    def _cache(self) -> WordCache:
        state = self._shared.value
        if state.cache is None:
            state.cache = WordCache()
        return state.cache

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        def encode_in_batches(encode_fn, items: list[bytes]) -> Iterator[bytes]:
            starts = range(0, len(items), _WORDS_PER_CALL)
            return chain.from_iterable(
                encode_fn(items[i : i + _WORDS_PER_CALL]) for i in starts
            )

        has_leading_space = [
            self._by_word and _WORD_START_PATTERN.match(word) is not None
            for word in words
        ]
        spaced_ids = encode_in_batches(
            self._encode_in_one, list(compress(words, has_leading_space))
        )
        other_ids = encode_in_batches(
            self._encode_anew, list(compress(words, map(not_, has_leading_space)))
        )
        return [
            next(spaced_ids if has_space else other_ids)
            for has_space in has_leading_space
        ]

    def _encode_in_one(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one joined text, at half the cost, if the ids split back unambiguously."""
        separator_ids, joined_ids = self._encode_anew(
            [_SEPARATOR, _SEPARATOR.join(words)]
        )
        parts = joined_ids.split(separator_ids or None)
        is_valid_split = len(parts) == len(words) and not any(
            len(p) % TOKEN_ID_DTYPE.itemsize for p in parts
        )
        return parts if separator_ids and is_valid_split else self._encode_anew(words)

    def _encode_anew(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of the last space before each word and of punctuation after a letter."""
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte, curr_byte, next_byte = (data[positions + shift] for shift in (-1, 0, 1))
    return positions[
        (curr_byte == ord(" ")) & ~_MAY_BE_SPACE[next_byte]
        | _IS_PUNCTUATION[curr_byte] & _IS_LETTER[prev_byte]
    ]
