"""Batch tokenization that encodes each distinct word only once, where the tokenizer allows it."""

from __future__ import annotations

import re
import string
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storelens.llm.arrays import (
    EncodedTexts,
    to_binary_array,
    to_byte_buffer,
    encode,
    hash_strings,
)

_REMEMBERED_WORDS, _SLOTS = 1_500_000, 1 << 23
_ENCODE_BATCH_SIZE = 2048
_IS_SPACE = bytes(chr(code) in string.whitespace for code in range(256))
_IS_PUNCTUATION = bytes(chr(code) in string.punctuation for code in range(256))
# Indexed by code point, for one- and two-byte UTF-8 characters.
# U+0130 is excluded because its lowercase form ends with a combining dot above.
_IS_LETTER = np.array(
    [chr(code).lower().isalpha() for code in range(0x500)] + [False] * 0x300
)
# The lowercase letters of the Latin, Greek and Cyrillic scripts.
_LOWERCASE_LETTERS = "".join(
    chr(code) for code in range(0x500) if unicodedata.category(chr(code)) == "Ll"
)
# A tokenizer that preserves case or spacing, or merges letters with punctuation, encodes this differently word by word.
_PROBE_TEXT = " The QUICK  fox's e-mail:\tisn't (it)\r\nsent... Écrit, 2024.\v<a href='x'>U.S.A.</a>\f\n\n"


def split_words(texts: pa.Array) -> EncodedTexts:
    """Lowercase A-Z and split each text into words, at whitespace and wherever punctuation follows a letter."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_space, is_punct = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_IS_SPACE, _IS_PUNCTUATION)
    )
    punct_positions = np.flatnonzero(is_punct)
    last, lead = (
        data.take(punct_positions - lag, mode="clip").astype(np.int64) for lag in (1, 2)
    )
    prev_code_points = np.where(
        last < 0x80,
        last,
        np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0),
    )
    is_word_start = np.concatenate([[True], is_space])
    is_word_start[punct_positions[_IS_LETTER[prev_code_points]]] = is_word_start[
        text_offsets
    ] = True
    is_word_start[:-1] &= ~is_space
    word_starts = np.flatnonzero(is_word_start)
    words = pc.ascii_rtrim_whitespace(
        to_binary_array(data, word_starts).view(pa.string())
    )
    return encode(words, np.searchsorted(word_starts, text_offsets))


class TextEncoder:
    """A tokenizer loaded from a ``tokenizers`` JSON file. It is serialized with the job and caches ids per word."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = "|".join(map(re.escape, added_tokens))
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter)
            for letter in _LOWERCASE_LETTERS
        }
        self._forget()
        probe = pa.array([_PROBE_TEXT, _LOWERCASE_LETTERS])
        words = split_words(probe)
        self.by_word = self._from_words(
            words, hash_strings(words.distinct)
        ) == self._whole(probe)
        self._forget()

    def encode(
        self, texts: pa.Array, words: EncodedTexts, hashes: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids, adding no special tokens, given its ``split_words`` output and word hashes."""
        if not self.by_word:
            return self._whole(texts)
        ids = self._from_words(words, hashes)
        if not self._added:
            return ids
        # Splitting and lowercasing could break up a special token or create a spurious one.
        has_special = pc.match_substring_regex(texts, self._added, ignore_case=True)
        if not has_special.true_count:
            return ids
        return _merge_by_mask(
            has_special,
            self._whole(texts.filter(has_special)),
            ids.filter(pc.invert(has_special)),
        )

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer is not None
            else text
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )
        self._slots = np.zeros(0, np.int32)

    def _from_words(self, words: EncodedTexts, hashes: np.ndarray) -> pa.ListArray:
        """Encode words through a direct-mapped cache. A word evicted by a slot collision is tokenized again."""
        if len(self._words) > _REMEMBERED_WORDS or not len(self._slots):
            self._forget()
            self._slots = np.full(_SLOTS, -1, np.int32)
        slots = hashes % _SLOTS
        indices = self._slots[slots]
        is_cached = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)), words.distinct
        ).fill_null(False)
        misses = np.flatnonzero(pc.invert(is_cached))
        indices[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays([self._words, words.distinct.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._new_words(words.distinct.take(misses))]
        )
        # Arrow's take is much faster on binary arrays than on list arrays.
        ids = self._ids.take(indices)
        data, offsets = to_byte_buffer(
            to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()).take(
                words.ids
            )
        )
        return pa.ListArray.from_arrays(
            offsets[words.offsets] // 4, data.view(np.uint32)
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize uncached words. Lowercase alphabetic ones go directly to the model, at a fifth of the full cost."""
        is_alpha = pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$")
        normalized = " ".join(
            words.filter(is_alpha).to_numpy(zero_copy_only=False)
        ).translate(self._spelling)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in normalized.split():
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        alpha_ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
        return _merge_by_mask(
            is_alpha, alpha_ids, self._whole(words.filter(pc.invert(is_alpha)))
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


def _merge_by_mask(
    mask: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge the two parts of an array that was split by ``mask``, restoring the original order."""
    order = np.argsort(mask.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([false_values, true_values]).take(
        np.argsort(order, kind="stable")
    )
