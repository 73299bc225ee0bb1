"""Tokenization with the ``tokenizers`` library, encoding each distinct word once per batch."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from railstar.functions.columns import ColumnOrName
from railstar.llm.batches import BYTES_PER_SLICE, iter_batch_slices, text_buffers
from railstar.llm.frames import text_or_empty

BYTES_PER_DICTIONARY = 32 << 20
BYTES_PER_CALL = 8 << 10

# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass
class Tokenizer:
    """A ``tokenizers`` wrapper that is serialized to executors as its JSON definition."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Load a tokenizer definition. Executors don't need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of flattened token ids and per-text token counts.

        The ids match the library's encoding of each full text, with no special tokens added.
        """
        texts = texts.cast(pa.string())
        for text_slice in iter_batch_slices(
            pc.binary_length(texts).to_numpy(), BYTES_PER_DICTIONARY
        ):
            if self._word_openers is None:
                yield from (
                    (ids, np.array([len(ids)])) for ids in self._each(texts[text_slice])
                )
            else:
                yield from self._by_distinct_words(texts[text_slice])

    def id_of(self, token: str) -> int:
        """Return the id of a token, such as end-of-text. Raise ``KeyError`` if it is unknown."""
        return self._library.get_vocab()[token]

    def _each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (self._ids(text.as_py()) for text in texts)

    def _ids(self, text: str) -> np.ndarray:
        encoding = self._library.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoding.ids, np.uint32)

    def _by_distinct_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets, data = text_buffers(texts)
        text_slices = list(iter_batch_slices(np.diff(offsets), BYTES_PER_SLICE))
        word_starts = [
            self._word_starts(data, offsets[text_slice.start : text_slice.stop + 1])
            for text_slice in text_slices
        ]
        word_starts = np.concatenate([*word_starts, offsets[-1:]])
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, *map(pa.py_buffer, (word_starts, data))
        )
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary)
        first_word_indices = word_starts.searchsorted(offsets)
        for text_slice in text_slices:
            word_offsets = first_word_indices[text_slice.start : text_slice.stop + 1]
            word_tokens = encoded_words.take(
                words.indices[word_offsets[0] : word_offsets[-1]]
            )
            yield word_tokens.values.to_numpy(), np.diff(
                word_tokens.offsets.to_numpy()[word_offsets - word_offsets[0]]
            )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where texts can be split without changing their tokenization.

        These are text starts, a space or newline before a word, and a word's trailing "." or ",".
        """
        chunk = data[offsets[0] : offsets[-1]]
        is_start = np.zeros(len(chunk) + 1, bool)
        separator_indices = np.flatnonzero(_is_space_or_newline(chunk[:-1]))
        is_start[separator_indices] = self._word_openers[chunk[separator_indices + 1]]
        relative_offsets = offsets - offsets[0]
        is_start[relative_offsets - 1] = False
        is_start[relative_offsets] = True
        pre_punct_indices = np.flatnonzero(
            ((chunk[1:] == ord(".")) | (chunk[1:] == ord(","))) & is_start[2:]
        )
        prev_lower = chunk[pre_punct_indices] | 0x20
        is_start[
            pre_punct_indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))] + 1
        ] = True
        return (np.flatnonzero(is_start[:-1]) + offsets[0]).astype(np.int32)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, concatenating those with leading whitespace to reduce library calls."""
        offsets, data = text_buffers(words)
        sizes = np.diff(offsets)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        can_concat = (
            (sizes > 1)
            & _is_space_or_newline(data[offsets[:-1]])
            & self._word_openers[second_bytes]
        )
        ids = [np.empty(0, np.uint32), *self._each(words.filter(~can_concat))]
        offsets, data = text_buffers(words.filter(can_concat))
        for word_slice in iter_batch_slices(sizes[can_concat], BYTES_PER_CALL):
            ids.append(
                self._ids(
                    data[offsets[word_slice.start] : offsets[word_slice.stop]]
                    .tobytes()
                    .decode()
                )
            )
        ids = np.concatenate(ids)
        order = np.argsort(can_concat, kind="stable")
        end_offsets = np.cumsum(self._token_sizes[ids]).searchsorted(
            np.cumsum(sizes[order]), "right"
        )
        word_tokens = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids
        )
        return word_tokens.take(np.argsort(order, kind="stable"))

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens use one character per byte."""
        vocabulary = self._library.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._library.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    @cached_property
    def _word_openers(self) -> np.ndarray | None:
        """Mask of byte values for which a preceding space or newline always starts a pre-token.

        None unless this is a plain byte-level tokenizer; texts are then encoded individually.
        """
        tokenizer = self._library
        pre_tokenizer_config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            not {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            <= pre_tokenizer_config.items()
            or tokenizer.normalizer
            or any(
                t.lstrip or t.rstrip or t.single_word or " " in t.content
                for t in added_tokens
            )
        ):
            return None
        starts_word = np.arange(256) > ord(" ")
        starts_word[
            [
                *MULTIBYTE_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        return starts_word

    def __getstate__(self) -> dict:
        return {"definition": self.definition}


def token_count(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in each text, or 0 if the text is null."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(counts, pa.int64()) for _, counts in tokenizer.encode(texts)
            )

    return count(text_or_empty(text))


def token_ids(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Return the token ids of each text, or an empty array if the text is null."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids, counts in tokenizer.encode(texts):
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    return encode(text_or_empty(text))


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))
