"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

A few frequent words make up most of a corpus. Byte-level tokenizers never merge across word
boundaries, so texts are split at those boundaries and each distinct chunk is encoded once. This
produces the same ids as encoding the whole text, several times faster. Tokenizers that depend on
context across chunk boundaries fall back to whole-text encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from dialtally.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_batches,
    slice_texts,
)

ID_TYPE = np.dtype("<u4")

# Chunks are deduplicated over a large window of texts, but processed in small slices that fit in
# the CPU cache.
_WINDOW_BYTES = 64 * 2**20
_SLICE_BYTES = 2**20

# Limit chunks per tokenizer call, since its result objects use far more memory than the ids alone.
_CHUNKS_PER_CALL = 512

# Latin, Greek and Cyrillic letters. None composes with the next under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

# Covers every type of chunk boundary with every class of adjacent character.
_PROBE_TEXTS = [
    "".join(parts) for parts in product(["a", "É", "7", ".", "'s", " ", "\n"], repeat=4)
]


class EncodedTexts(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    offsets: np.ndarray


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes texts and appends ``end_id`` to each.

    Null texts are treated as empty, and special token strings are encoded as ordinary text. The
    vocabulary file is loaded at construction, so executors don't need access to it.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pa.array([np.array(end_id, ID_TYPE).tobytes()])

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        self._token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_lengths[token_id] = len(token.removesuffix(suffix))
        letters = "".join(
            letter for letter in _LETTERS if len(self._prepare(f"a{letter}a")) == 1
        )
        self._plain_word = f"^ ?[{letters}]+$"
        self._spellings = {
            ord(char): "".join(self._prepare(char)) for char in f" {letters}"
        }

        probe = pa.array(_PROBE_TEXTS)
        chunked = next(self._encode_chunks(probe))
        unchunked = next(self._encode_whole(probe))
        self.by_chunks = np.array_equal(chunked.ids, unchunked.ids)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, EncodedTexts]]:
        """Encode the ``text`` column, yielding small batches and their token ids in input order."""
        encode_window = self._encode_chunks if self.by_chunks else self._encode_whole
        for window in slice_batches(batches, _WINDOW_BYTES):
            for encoded in encode_window(window["text"]):
                num_rows = len(encoded.offsets) - 1
                yield window.slice(0, num_rows), encoded
                window = window.slice(num_rows)

    def _encode_whole(self, texts: pa.Array) -> Iterator[EncodedTexts]:
        for text_slice in slice_texts(texts.fill_null(""), _SLICE_BYTES):
            boundaries = np.arange(len(text_slice) + 1)
            yield _gather_token_ids(
                pa.concat_arrays([*self._each(text_slice), self._end]),
                boundaries[:-1],
                boundaries,
            )

    def _encode_chunks(self, texts: pa.Array) -> Iterator[EncodedTexts]:
        slices = [
            _split_into_chunks(text_slice)
            for text_slice in slice_texts(texts, _SLICE_BYTES)
        ]
        merged = pa.concat_arrays(
            [chunks.dictionary for chunks, _ in slices]
        ).dictionary_encode()
        distinct = merged.dictionary.cast(pa.string())
        is_word = pc.match_substring_regex(distinct, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        entries = pa.concat_arrays(
            [
                *self._words(distinct.filter(is_word)),
                *self._each(distinct.filter(~is_word)),
                self._end,
            ]
        )
        chunk_to_entry = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        entry_indices = chunk_to_entry.astype(np.int32)[merged.indices.to_numpy()]
        for chunks, boundaries in slices:
            yield _gather_token_ids(
                entries, entry_indices[chunks.indices.to_numpy()], boundaries
            )
            entry_indices = entry_indices[len(chunks.dictionary) :]

    def _each(self, chunks: pa.Array) -> Iterator[pa.Array]:
        # Set on every call because this flag is lost when the tokenizer is pickled.
        self._tokenizer.encode_special_tokens = True
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            id_lists = _encode_batch(
                self._tokenizer, chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            )
            ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
            yield to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))

    def _words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode plain words directly with the model, using token lengths to find word offsets."""
        word_tokenizer = Tokenizer(self._tokenizer.model)
        word_tokenizer.pre_tokenizer = CharDelimiterSplit("\t")
        for start in range(0, len(words), _CHUNKS_PER_CALL):
            batch = words[start : start + _CHUNKS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            normalized = "\t".join(batch).translate(self._spellings)
            ids = np.array(_encode_batch(word_tokenizer, [normalized])[0], ID_TYPE)
            char_offsets = lengths_to_offsets(list(map(len, normalized.split("\t"))))
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), char_offsets
            )
            yield to_binary_array(ids, offsets.clip(max=len(ids)))

    def _prepare(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return [
        result.ids
        for result in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _gather_token_ids(
    entries: pa.Array, indices: np.ndarray, boundaries: np.ndarray
) -> EncodedTexts:
    """Gather packed token ids by index, appending the last entry (the end token) to each text."""
    data, offsets = flatten_bytes(
        entries.take(np.insert(indices, boundaries[1:], len(entries) - 1))
    )
    text_offsets = offsets[boundaries + np.arange(len(boundaries))]
    return EncodedTexts(data.view(ID_TYPE), text_offsets // ID_TYPE.itemsize)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts and the chunk offset of each text boundary.

    Texts are split before a space or newline adjacent to a visible character, and between a letter
    and a following period or comma.
    """
    data, offsets = flatten_bytes(texts)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3. Characters with the
    # lead byte 0xC3 are letters, except for the multiplication and division signs.
    starts_visible = is_visible | ((data >= 0xC3) & (data <= 0xE0)) | (data >= 0xE4)
    starts_visible[offsets[offsets < len(data)]] = False
    ends_letter = (data | 0x20) - ord("a") < 26
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & is_visible[:-1]) | (
        (is_whitespace | is_punct)[1:] & ends_letter[:-1]
    )
    is_boundary[:-2] |= is_whitespace[:-1] & starts_visible[1:]
    is_boundary[1:-1] |= (data[:-1] == ord("\n")) & starts_visible[1:]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, offsets
    )
