"""Word splitting and n-gram hashing for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockloom.llm.kernels.arrays import lengths_to_offsets

# The two odd multipliers of the SplitMix64 mixing function.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the vocabulary, the vocabulary index of each occurrence, and per-text offsets."""

    vocabulary: pa.Array
    indexes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. The input must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence's 64-bit hash with its next element from ``following``."""
    mixed = hashes * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += following
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``buckets`` equal-width ranges, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )
