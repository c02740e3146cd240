"""Word segmentation by Unicode script, and character n-gram feature extraction."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stockloom.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_parent_indices,
    find_run_offsets,
    to_binary,
)
from stockloom.llm.kernels.words import chain

# Inclusive code point ranges of each script's Unicode blocks. All other letters share a fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script id 0 is reserved for non-word characters, and the last id for unlisted scripts.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
MAX_NGRAM_LENGTH = 4
N_FEATURES = 1 << 17


class ScriptWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. A word is a run of letters and combining marks in one script."""

    spellings: np.ndarray
    """The concatenated lowercase code points of all distinct words."""
    spelling_bounds: np.ndarray
    scripts: np.ndarray
    """The script id of each distinct word."""
    indexes: np.ndarray
    """The dictionary index of each word occurrence."""
    starts: np.ndarray
    """The start offset of each occurrence within its text, in code points."""
    bounds: np.ndarray
    """Per-text offsets into the word occurrences."""

    def lengths(self) -> np.ndarray:
        """Return the length of each word occurrence in code points."""
        return np.diff(self.spelling_bounds)[self.indexes]

    def feature_bounds(self) -> np.ndarray:
        """Return the offsets of the distinct words in each array yielded by ``features``."""
        return self.spelling_bounds + np.arange(len(self.spelling_bounds))

    def features(self) -> Iterator[np.ndarray]:
        """Yield hashed n-grams of the space-padded distinct words for each n-gram length. Feature 0 is padding."""
        word_indices = offsets_to_parent_indices(self.feature_bounds())
        size = len(word_indices)
        padded = np.pad(
            np.insert(self.spellings, self.spelling_bounds, ord(" ")),
            (0, MAX_NGRAM_LENGTH),
        )
        remaining_chars = self.feature_bounds()[word_indices + 1] + 1 - np.arange(size)
        hashes = np.ones(size, np.uint64)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = chain(hashes, padded[length - 1 : length - 1 + size])
            yield np.where(
                remaining_chars >= length, hashes.view(np.int64) & N_FEATURES - 1, 0
            )


def split_words_by_script(texts: list[str]) -> ScriptWords:
    """Split texts into lowercase, single-script words and dictionary-encode them."""
    script_table, is_letter, lowercase_table = _character_tables()
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    scripts = script_table.take(code_points)
    run_offsets = find_run_offsets(scripts)
    word_runs = np.flatnonzero(
        np.logical_or.reduceat(is_letter.take(code_points), run_offsets[:-1])
    )
    encoded = (
        to_binary(lowercase_table.take(code_points), run_offsets)
        .take(word_runs)
        .dictionary_encode()
    )
    vocab_code_points, vocab_offsets = from_binary(encoded.dictionary, np.uint32)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(run_offsets[word_runs], text_starts)
    word_starts = (
        run_offsets[word_runs] - text_starts[offsets_to_parent_indices(offsets)]
    )
    word_scripts = script_table[vocab_code_points[vocab_offsets[:-1]]]
    return ScriptWords(
        vocab_code_points,
        vocab_offsets,
        word_scripts,
        encoded.indices.to_numpy(),
        word_starts,
        offsets,
    )


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the script id, letter flag and lowercase lookup tables, indexed by code point."""
    size = sys.maxunicode + 1
    categories = np.fromiter(
        (ord(unicodedata.category(chr(code_point))[0]) for code_point in range(size)),
        np.uint8,
        size,
    )
    is_letter = categories == ord("L")
    script_table = np.full(size, N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    script_table[~is_letter & (categories != ord("M"))] = 0
    lowercase_table = np.arange(size, dtype=np.uint32)
    lowercase_table[is_letter] = [
        ord(chr(code_point).lower()[0])
        for code_point in np.flatnonzero(is_letter).tolist()
    ]
    return script_table, is_letter, lowercase_table
