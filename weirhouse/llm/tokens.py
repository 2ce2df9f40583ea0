"""Tokenization of full texts into ids stored as little-endian unsigned 32-bit integers."""

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from weirhouse.llm.workers import split_text_batches

ID_BYTES = 4

_CHUNK_BYTES = 2 << 20
_MAX_CACHED_WORDS = 330_000
_MAX_CACHED_WORD_LENGTH = 32

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

_LETTER, _SIGN, _BLANK, _MAYBE_BLANK, _OTHER = range(5)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[:128] = _SIGN
_BYTE_KINDS[:33] = _BLANK
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
# UTF-8 lead bytes of non-ASCII whitespace characters.
_BYTE_KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_BLANK


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_text(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Tokenize text without adding special tokens, then append ``end_id``. Null counts as empty.

    The tokenizer file must exist at ``tokenizer_path`` on every executor.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_encoder(tokenizer_path)
        end_token = _serialise_ids([end_id])
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for chunk in split_text_batches(record_batches, _CHUNK_BYTES):
            ids = encoder.ids(chunk["text"].fill_null(""))
            yield pa.array([text_ids + end_token for text_ids in ids], pa.binary())

    return arrow_udf(encode, "binary").asNondeterministic()(text)


class _CachingEncoder(dict):
    """A tokenizer wrapper that caches token ids per word, making encoding several times faster.

    A byte-level tokenizer never merges across the end of a run of letters or the space before a
    word, so a text can be split at those boundaries and the ids of its words concatenated. Other
    tokenizers, and texts that contain a special token, bypass the cache.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._merge = tokenizer.model.tokenize
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spelling = {
            ord(char): pre_tokenize(char)[0][0] for char in f" {_LATIN_LETTERS}"
        }

    def ids(self, texts: pa.Array) -> list[bytes]:
        bypass_mask = np.full(len(texts), not self._by_words)
        for special_token in self._specials:
            bypass_mask |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        utf8_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        cached_ids = iter(self._word_by_word(utf8_texts[~bypass_mask]))
        return [
            (
                self._whole(text.decode(errors="replace"))
                if bypass_cache
                else next(cached_ids)
            )
            for text, bypass_cache in zip(utf8_texts, bypass_mask)
        ]

    def _word_by_word(self, texts: np.ndarray) -> list[bytes]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        kinds = _BYTE_KINDS[data]
        is_word_start = np.zeros(len(data) + 1, bool)
        is_non_blank = (kinds != _BLANK) & (kinds != _MAYBE_BLANK)
        is_word_start[1:-1] = (kinds[:-1] == _LETTER) & (
            (kinds[1:] == _SIGN) | (kinds[1:] == _BLANK)
        )
        is_word_start[:-2] |= (data[:-1] == ord(" ")) & is_non_blank[1:]
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            words.indices
        )
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(word_starts, text_starts), ids
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if _PLAIN_WORD.fullmatch(text):
            ids = _serialise_ids(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        else:
            ids = self._whole(text)
        if len(self) >= _MAX_CACHED_WORDS:
            # Evict the most recently added words, which tend to be the rarest.
            for _ in range(_MAX_CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _serialise_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)


def _serialise_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
