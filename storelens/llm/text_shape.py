"""Compact text shape features: character-class bigram frequencies, length and repetition.

No feature identifies a word or letter, so a model does not learn the languages or topics of its trusted texts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from storelens.llm.arrays import (
    to_byte_buffer,
    encode,
    split_lowercase_words,
    mix64,
    run_offsets,
)

# ASCII character classes. Control characters and non-ASCII bytes form two additional classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/=@\\^_`~",
    "<>[]{|}",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
        len(_CHAR_CLASSES) + (code > 127),
    )
    for code in range(256)
)
# Each threshold yields a feature measuring how far a text's word count falls below it.
_LENGTH_THRESHOLDS = np.array([4, 8, 16, 32, 64])
_RUN_LENGTHS = (1, 2, 4)

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + len(_LENGTH_THRESHOLDS) + len(_RUN_LENGTHS) + 1


def extract_shape_features(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` values in [0, 1] per text, computed from the full text independently of the others."""
    word_lists = split_lowercase_words(texts)
    words = encode(word_lists.values, word_lists.offsets.to_numpy())
    word_counts = np.diff(words.offsets)
    text_ids = words.owners()
    shortness = np.clip(2 - 2 * word_counts[:, None] / _LENGTH_THRESHOLDS, 0, 1)
    repeat_text_ids = text_ids[1:][
        (words.ids[1:] == words.ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    adjacent_repeat_score = np.sqrt(
        np.bincount(repeat_text_ids, minlength=len(texts)) / np.maximum(word_counts, 1)
    )
    ngrams = mix64(words.ids.astype(np.uint64) + 1)
    duplicate_ratios = []
    for n in _RUN_LENGTHS:
        within_text = text_ids[n - 1 :] == text_ids[: len(ngrams)]
        duplicate_ratios.append(
            _duplicate_ratio(
                ngrams[within_text], text_ids[: len(ngrams)][within_text], len(texts)
            )
        )
        ngrams = mix64(3 * ngrams[:-n] + ngrams[n:])
    return np.column_stack(
        [
            _char_class_bigram_features(texts),
            shortness,
            adjacent_repeat_score,
            *duplicate_ratios,
        ]
    )


def _char_class_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each bigram's relative frequency, so rare and common bigrams have similar variance."""
    data, offsets = to_byte_buffer(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    bigrams = char_classes[:-1] * _NUM_CHAR_CLASSES + char_classes[1:]
    spans = zip(offsets.tolist(), np.maximum(offsets[1:] - 1, 0).tolist())
    counts = np.array(
        [
            np.bincount(bigrams[start:end], minlength=_NUM_CHAR_CLASSES**2)
            for start, end in spans
        ]
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_ratio(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier one in the same text."""
    id_bits = num_texts.bit_length()
    keys = np.sort(text_ids.astype(np.uint64) << 64 - id_bits | hashes >> id_bits)
    total, distinct = (
        np.bincount(ids, minlength=num_texts)
        for ids in (text_ids, text_ids[run_offsets(keys)[:-1]])
    )
    return (total - distinct) / np.maximum(total, 1)
