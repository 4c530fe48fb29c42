"""Tokenization using a ``tokenizers`` file, with a per-word cache of token ids."""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabmeter.llm.support.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from cabmeter.llm.support.workers import slice_by_size

# Token id columns are binary values holding little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

SLICE_BYTES = 2 * 2**20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 32 * 2**20
_TOKENIZER_CALL_BYTES = 2**14

# Pipeline steps that never look across the boundaries from ``_find_word_boundaries``, so per-word caching is safe.
# Any other tokenizer receives whole texts.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_CACHEABLE_PIPELINES = (
    (None, _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_PRE_TOKENIZER,
                _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": False},
            ],
        },
    ),
)

_IS_BLANK, _IS_VISIBLE, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        string.whitespace,
        string.printable.strip(),
        string.ascii_letters,
        string.punctuation,
    )
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path, which must exist on every executor, and the EOS token id that ends each document."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, tokenizer_dir: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the EOS id after each text, and the offset of each text.

        No other special tokens are added, and any that appear literally in a text are encoded as ordinary text.
        """
        ids, offsets = _load_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachingWordEncoder:
    """Produces the same token ids as the wrapped tokenizer, but calls it only for words that aren't cached."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _MAX_CACHE_BYTES):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.wordwise = (
            (config["normalizer"], config["pre_tokenizer"]) in _CACHEABLE_PIPELINES
            and all(token["special"] for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._memory: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self.wordwise:
            id_bytes, offsets = get_bytes_and_offsets(self._tokenize(texts))
            return id_bytes.view(ID_TYPE), offsets // ID_TYPE.itemsize
        text_bytes, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(text_bytes, text_offsets)
        words = to_binary_array(text_bytes, word_offsets).dictionary_encode()
        id_bytes, offsets = get_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, tokenizing and caching any misses. The cache is cleared when full."""
        if sum(batch.nbytes for batch in self._memory) > self._memory_bytes:
            self._memory.clear()
        cache = pa.Table.from_batches(self._memory, _CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], value_set=words)
        hits = word_indices.drop_null().to_numpy()
        positions = np.full(len(words), -1)
        positions[hits] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = np.arange(len(hits), len(words))
        new_entries = pa.record_batch(
            [words.take(misses), self._tokenize(words.take(misses))],
            schema=_CACHE_SCHEMA,
        )
        self._memory += [new_entries] if len(misses) else []
        ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_entries["ids"]]
        )
        return ids.take(positions)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], pa.binary())]
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _TOKENIZER_CALL_BYTES
        ):
            batch = texts[batch_slice].cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded_batches.append(
                to_binary_array(
                    np.array(encoding.ids, ID_TYPE), sizes_to_offsets(token_counts)
                )
            )
        return pa.concat_arrays(encoded_batches)


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> CachingWordEncoder:
    return CachingWordEncoder(Tokenizer.from_file(path))


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Find UTF-8 byte offsets that no token spans: where whitespace begins or punctuation follows a letter."""
    is_visible = _IS_VISIBLE[text_bytes]
    # No two-byte character from U+00C0 onward is whitespace.
    is_visible[1:] |= (text_bytes[:-1] >= 0xC3) & (text_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & _IS_BLANK[text_bytes[1:]]
        | _IS_LETTER[text_bytes[:-1]] & _IS_MARK[text_bytes[1:]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
