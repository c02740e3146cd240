"""Tokenizer fast path for plain words. Skips normalization and pre-tokenization, which cost three times as much."""

from __future__ import annotations

import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from stockloom.llm.kernels.arrays import lengths_to_offsets, to_lists

# Latin, Greek and Cyrillic are below this code point. No cased letter combines with an adjacent letter.
_ALPHABETS_END = 0x530
# Exclude apostrophes: they can start a contraction, which has its own tokenization rules.
_PUNCTUATION = string.punctuation.replace("'", "")
_PUNCTUATION_PATTERN = re.compile(f"[{re.escape(_PUNCTUATION)}]+")
# The model is fastest on texts that fit in the CPU cache.
_WORDS_PER_TEXT = 256


class PlainWordEncoder:
    """Encoder for plain words: a run of cased letters, optionally followed by a run of ASCII punctuation.

    The tokenizer must treat each run as a single pre-token and mark its last token with
    ``end_of_word_suffix``. The normalized, pre-tokenized form of each character is computed once.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        characters = [chr(code_point) for code_point in range(_ALPHABETS_END)]
        cased_letters = (
            letter
            for letter in characters
            if unicodedata.category(letter) in ("Lu", "Ll")
        )
        letters = "".join(
            letter for letter in cased_letters if len(pre_tokenize(f"a{letter}a")) == 1
        )
        self._pattern = f"^[{letters}]+({_PUNCTUATION_PATTERN.pattern})?$"
        self._spellings = [
            "".join(pre_tokenize(character)) or " " for character in characters
        ]
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_piece = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_piece[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the plain words."""
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each plain word as a list of token ids."""
        word_strings = words.to_numpy(zero_copy_only=False)
        id_list = []
        for start in range(0, len(words), _WORDS_PER_TEXT):
            text = _PUNCTUATION_PATTERN.sub(
                r" \g<0>", " ".join(word_strings[start : start + _WORDS_PER_TEXT])
            )
            id_list += self._model.encode_batch_fast(
                [text.translate(self._spellings)], add_special_tokens=False
            )[0].ids
        token_ids = np.array(id_list, np.uint32)
        has_punctuation = pc.not_equal(
            pc.ascii_rtrim(words, _PUNCTUATION), words
        ).to_numpy(zero_copy_only=False)
        piece_offsets = np.append(0, np.flatnonzero(self._ends_piece[token_ids]) + 1)
        return to_lists(
            token_ids, piece_offsets[lengths_to_offsets(1 + has_punctuation)]
        )
