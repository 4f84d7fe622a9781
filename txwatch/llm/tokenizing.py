"""Tokenize with a ``tokenizers`` definition. The ids match encoding each full text without adding special tokens."""

import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from txwatch.llm.ragged import Ragged, prefix_sums
from txwatch.llm.words import utf8_bytes

_REMEMBERED_BYTES = 16 * 1024 * 1024
_WORDS_PER_CALL = 64


class Encoder:
    """Encodes batches of texts.

    A plain byte-level BPE never merges a non-whitespace character with the whitespace after it, so texts are split
    at those boundaries and only uncached words are tokenized. Other tokenizer types receive full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_space(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._dtype = np.min_scalar_type(len(self._token_bytes))
        # Cache of previously seen words, with their token ids and frequencies.
        self._words = pa.array([], pa.string())
        self._ids = self._encode_whole([])
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.StringArray) -> Ragged:
        if not self._by_word:
            return self._encode_whole(np.asarray(texts))
        content = utf8_bytes(texts)
        n_cached = len(self._words)
        bounds = _word_bounds(content)
        dictionary_array = pa.concat_arrays(
            [self._words, _split_at_offsets(content, bounds)]
        ).dictionary_encode()
        words = dictionary_array.dictionary
        codes = np.asarray(dictionary_array.indices)[n_cached:]

        text_starts = np.searchsorted(bounds, content.offsets)
        is_nonempty = content.lengths > 0
        boundary_indices = (
            codes[
                np.append(
                    text_starts[:-1][is_nonempty], text_starts[1:][is_nonempty] - 1
                )
            ]
            - n_cached
        )
        new_ids = self._encode_words(
            words[n_cached:], boundary_indices[boundary_indices >= 0]
        )
        ids = Ragged.from_lengths(
            np.append(self._ids.values, new_ids.values),
            np.append(self._ids.lengths, new_ids.lengths),
        )
        self._remember(
            words,
            ids,
            np.bincount(codes, minlength=len(words))
            + np.pad(self._uses, (0, len(new_ids))),
        )
        encoded_words = ids.take(codes)
        return Ragged(encoded_words.values, encoded_words.offsets[text_starts])

    def _encode_whole(self, texts: Iterable[str]) -> Ragged:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Ragged.from_lengths(
            np.fromiter(chain.from_iterable(ids), self._dtype),
            [len(row) for row in ids],
        )

    def _encode_words(
        self, words: pa.StringArray, boundary_indices: np.ndarray
    ) -> Ragged:
        """Encode words in concatenated batches to reduce tokenizer calls.

        Words that start or end a text (``boundary_indices``) could merge with adjacent words, so each is encoded alone.
        """
        content = utf8_bytes(words)
        split_points = np.concatenate(
            [
                np.arange(0, len(words), _WORDS_PER_CALL),
                boundary_indices,
                boundary_indices + 1,
                [len(words)],
            ]
        )
        ids = self._encode_whole(
            np.asarray(
                _split_at_offsets(content, content.offsets[np.unique(split_points)])
            )
        ).values
        return Ragged(
            ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), content.offsets)
        )

    def _remember(
        self, words: pa.StringArray, ids: Ragged, frequencies: np.ndarray
    ) -> None:
        if words.nbytes > _REMEMBERED_BYTES:
            by_frequency = np.argsort(-frequencies, kind="stable")
            retained_indices = np.sort(
                by_frequency[
                    np.cumsum(utf8_bytes(words).lengths[by_frequency])
                    <= _REMEMBERED_BYTES // 2
                ]
            )
            words = words.take(retained_indices)
            ids = ids.take(retained_indices)
            frequencies = frequencies[retained_indices]
        self._words, self._ids, self._uses = words, ids, frequencies


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the Python worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _split_at_offsets(content: Ragged, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content.values)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _splits_before_space(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _word_bounds(content: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces or newlines after a known non-whitespace character."""
    padded = np.append(np.zeros(3, np.uint8), content.values)
    separator_offsets = np.flatnonzero(
        (content.values == ord(" ")) | (content.values == ord("\n"))
    )
    last = padded[separator_offsets + 2]
    second_last = padded[separator_offsets + 1]
    third_last = padded[separator_offsets]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    follows_non_whitespace = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary = np.zeros(len(content.values) + 1, bool)
    is_boundary[separator_offsets[follows_non_whitespace]] = is_boundary[
        content.offsets
    ] = True
    return np.flatnonzero(is_boundary)
