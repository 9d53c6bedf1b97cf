"""Batch tokenization inside Spark tasks, using a serialized `tokenizers` tokenizer."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from pawtally.llm.batches import split_words

_WORD_CACHE_SIZE = 1_000_000

# A plain word consists of Latin-1 letters (all non-combining) and optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

_SPACING_PROBE = " One,  two\n\n3\t4\x0b5\x0cé\r\n's "
_PLAIN_PROBES = [*_LETTERS, _LETTERS + _PUNCTUATION, "Été.", "camelCase,"]


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Two fast paths give a large speedup. Each is enabled only if it matches the tokenizer's output
    on probe strings. If the tokenizer discards whitespace, texts can be encoded word by word, so
    each distinct word is encoded once and cached. Plain words can also be normalised per character
    and passed directly to the tokenizer's model, which skips expensive offset tracking.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(c): self._as_model_input(c) for c in _LETTERS + _PUNCTUATION
        }
        self._mark_ids = lru_cache(maxsize=1000)(self._model_ids)

        per_word_ids = [
            id_ for word in _SPACING_PROBE.split() for id_ in self._text_ids(word)
        ]
        self._drops_spacing = self._text_ids(_SPACING_PROBE) == per_word_ids
        supports_fast_path = all(
            self._quick_ids(w) == self._text_ids(w) for w in _PLAIN_PROBES
        )
        self._word_ids = self._quick_ids if supports_fast_path else self._text_ids
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self._drops_spacing:
            ids = _to_list_array(map(self._text_ids, texts.to_pylist()))
            return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())
        words, word_counts = split_words(texts.cast(pa.large_string()))
        ids = self._look_up(words.dictionary).take(words.indices)
        end_offsets = ids.offsets.to_numpy()[np.cumsum(word_counts)]
        return ids.flatten().to_numpy(), np.diff(end_offsets, prepend=0)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for distinct words, encoding only the cache misses."""
        if len(self._known_words) > _WORD_CACHE_SIZE:
            self._forget_words()
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._known_words) + np.arange(
            is_cache_miss.sum()
        )
        new_words = words.filter(is_cache_miss)
        new_ids = _to_list_array(
            map(self._word_ids, new_words.to_numpy(zero_copy_only=False))
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _forget_words(self) -> None:
        self._known_words, self._known_ids = pa.array(
            [], pa.large_string()
        ), _to_list_array([])

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _quick_ids(self, word: str) -> list[int]:
        if match := _PLAIN_WORD_PATTERN.fullmatch(word):
            return self._model_ids(match[1]) + self._mark_ids(match[2])
        return self._text_ids(word)

    def _model_ids(self, piece: str) -> list[int]:
        return [
            token.id for token in self._model.tokenize(piece.translate(self._spelling))
        ]

    def _as_model_input(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(ids))
