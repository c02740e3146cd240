"""Encode batches of text as token ids using a pretrained tokenizer file."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockloom.llm.kernels.arrays import lengths_to_offsets, to_lists
from stockloom.llm.kernels.plain_words import PlainWordEncoder
from stockloom.llm.kernels.words import split_words

# Target amount of text per batch, to amortize the cost of scanning the whole word cache for each batch.
ENCODING_BATCH_BYTES = 4 << 20

# Each Python worker caches token ids for this many words, using about 40 MB.
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
_WORDS_PER_CHUNK = 50_000
_SEPARATOR = " ~ "


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file accessible to every executor, and the end-of-document token id.

    Set ``wordwise`` if the tokenizer drops whitespace and no token spans it. Each distinct word is
    then encoded once instead of at every occurrence, which gives the same ids several times faster.
    Also set ``plain_words`` if the tokenizer meets the requirements of ``PlainWordEncoder``.
    """

    path: str
    end_id: int
    wordwise: bool = False
    plain_words: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        encoder = _get_encoder(self.path, self.plain_words)
        token_ids, offsets = (
            encoder.encode_wordwise(texts)
            if self.wordwise
            else encoder.encode_whole(texts)
        )
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lowercase word BPE vocabulary in ``folder`` or ``$TOKENIZER_DIR``, with end-of-document id 2."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, end_id=2, wordwise=True, plain_words=True)


class _Encoder:
    """A tokenizer that caches token ids for the first words it sees, since frequent words tend to appear early."""

    def __init__(self, path: str, plain_words: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = PlainWordEncoder(self._tokenizer) if plain_words else None
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._words = pa.chunked_array([], pa.string())
        self._word_ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        token_ids = pa.array(
            [encoding.ids for encoding in encodings], self._word_ids.type
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def encode_wordwise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        token_ids = self._look_up(words.vocabulary.cast(pa.string())).take(
            words.indexes
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[words.bounds]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        match_indexes = pc.index_in(self._words, value_set=words)
        hit_indexes = match_indexes.drop_null().to_numpy()
        miss_indexes = np.delete(np.arange(len(words)), hit_indexes)
        new_words = words.take(miss_indexes)
        new_ids = self._encode_new(new_words)
        token_ids = pa.concat_arrays(
            [self._word_ids.filter(match_indexes.is_valid()).combine_chunks(), new_ids]
        )
        if len(new_words) and len(self._words) < _WORD_CACHE_SIZE:
            self._words = _append_values(self._words, new_words)
            self._word_ids = _append_values(self._word_ids, new_ids)
        return token_ids.take(np.argsort(np.concatenate([hit_indexes, miss_indexes])))

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_plain = (
            self._plain.accepts(words) if self._plain else np.zeros(len(words), bool)
        )
        fallback_words = words.filter(~is_plain)
        batch_starts = range(0, len(fallback_words), _WORDS_PER_CALL)
        chunks = [
            self._encode_words(fallback_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        if is_plain.any():
            chunks.append(self._plain.encode(words.filter(is_plain)))
        reorder_indexes = (
            np.where(
                is_plain,
                len(fallback_words) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return (
            pa.chunked_array(chunks, self._word_ids.type)
            .combine_chunks()
            .take(reorder_indexes)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string for speed, or as pretokenized input if the separator id is ambiguous."""
        word_list = words.to_pylist()
        (joined_encoding,) = self._tokenizer.encode_batch_fast(
            [_SEPARATOR.join([*word_list, ""])], add_special_tokens=False
        )
        token_ids = np.array(joined_encoding.ids, np.uint32)
        word_ends = (
            np.flatnonzero(token_ids == self._separator_ids[0])
            if len(self._separator_ids) == 1
            else []
        )
        if len(word_ends) == len(words):
            return to_lists(
                np.delete(token_ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            )
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_lists(np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths))


def _append_values(column: pa.ChunkedArray, values: pa.Array) -> pa.ChunkedArray:
    """Return the column with ``values`` appended. Only its last chunk is copied, and only if it is small."""
    chunks = column.chunks
    if chunks and len(chunks[-1]) < _WORDS_PER_CHUNK:
        values = pa.concat_arrays([chunks.pop(), values])
    return pa.chunked_array([*chunks, values])


@functools.lru_cache(maxsize=2)
def _get_encoder(path: str, plain_words: bool) -> _Encoder:
    return _Encoder(path, plain_words)
