"""Language identification at the document level, and at the span level for mixed-language documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.columns import select_sanitized_text
from stockloom.llm.kernels.arrays import (
    BATCH_BYTES,
    offsets_to_parent_indices,
    find_run_offsets,
    split_batches,
    to_lists,
)
from stockloom.llm.kernels.scripts import (
    MAX_NGRAM_LENGTH,
    N_FEATURES,
    N_SCRIPTS,
    ScriptWords,
    split_words_by_script,
)
from stockloom.llm.kernels.viterbi import viterbi_decode
from stockloom.llm.runtime import ship_package

UNDETERMINED = "und"
# The model uses about 0.5 MB per language, regardless of corpus size.
MAX_LANGUAGES = 256

_BACKGROUND_WEIGHT = 0.01
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language log-likelihoods of hashed character n-grams, and the candidate languages for each script."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    """Shape ``(n_features, n_languages)``."""
    is_candidate: np.ndarray
    """Shape ``(n_scripts, n_languages)``."""

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return each distinct word's log-likelihood per language, or ``-inf`` if its script excludes the language."""
        char_scores = sum(
            self.log_likelihoods.take(features, axis=0) for features in words.features()
        )
        # Scale down because overlapping n-grams of different lengths count the same evidence repeatedly.
        scores = (
            np.add.reduceat(char_scores, words.feature_bounds()[:-1]) / MAX_NGRAM_LENGTH
        )
        return np.where(self.is_candidate[words.scripts], scores, -np.inf)


def fit_languages(
    training_df: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Fit a model from character n-gram and script counts per ``lang``, using the full text of every row.

    Rows with a null ``lang`` or ``text`` are skipped. A language is a candidate for each script that accounts
    for at least ``min_script_share`` of its words. If no language qualifies for a script, all are candidates.
    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    ship_package(training_df.sparkSession)
    labels = (
        training_df.select("lang")
        .dropna()
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(row.lang for row in labels)
    totals = (
        training_df.select("lang", "text")
        .dropna()
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            partial(_count_features, languages=languages),
            "cell long, occurrences double",
        )
        .groupBy("cell")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.zeros((N_FEATURES + N_SCRIPTS, len(languages)), np.float32)
    counts.put(totals["cell"].to_numpy(), totals["occurrences"].to_numpy())
    counts[0] = 0
    ngram_freqs, script_freqs = (
        section / np.maximum(section.sum(axis=0, dtype=np.float64), 1)
        for section in np.split(counts, [N_FEATURES])
    )
    # Smooth towards the mean across languages so that an n-gram unseen in training scores equally in all of them.
    background = ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1) + 1e-9
    uses_script = script_freqs >= min_script_share
    return LanguageModel(
        tuple(languages),
        np.log(ngram_freqs + _BACKGROUND_WEIGHT * background).astype(np.float32),
        uses_script | ~uses_script.any(axis=1, keepdims=True),
    )


def label_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict the language of each word, and label each document with its dominant language by letter count.

    A word's candidate languages are filtered by script and scored by character n-grams. Viterbi decoding
    over the words applies ``switch_penalty``, in nats, to each language switch. No shuffle is required.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` and ``spans``. Span offsets are
    zero-based, end-exclusive code point positions. The score is the fraction of letters in the predicted
    language, times the posterior probability of that language given its words. Ties go to the language that
    sorts first. Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if
    the model has no languages. Predictions depend only on ``text``; other columns are dropped.
    """
    spark = documents.sparkSession
    ship_package(spark)
    predict = partial(
        _label_batches,
        shared=spark.sparkContext.broadcast(model),
        penalty=switch_penalty,
    )
    return select_sanitized_text(documents).mapInArrow(predict, _PREDICTION_SCHEMA)


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(N_FEATURES + N_SCRIPTS))
    for batch in split_batches(batches, "text"):
        for language in batch["lang"].unique():
            words = split_words_by_script(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            )
            word_counts = np.bincount(words.indexes)
            counts = totals[language.as_py()]
            weights = np.repeat(word_counts, np.diff(words.feature_bounds())).astype(
                float
            )
            counts[N_FEATURES:] += np.bincount(words.scripts, word_counts, N_SCRIPTS)
            for features in words.features():
                counts[:N_FEATURES] += np.bincount(features, weights, N_FEATURES)
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": feature_ids * len(languages) + languages.index(language),
                "occurrences": counts[feature_ids],
            }
        )


def _label_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, penalty: float
) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    # The score matrix has one entry per word and language, so use smaller batches when there are many languages.
    for batch in split_batches(
        batches, "text", min(BATCH_BYTES, 16 * BATCH_BYTES // len(lang_codes))
    ):
        words = split_words_by_script(
            batch["text"].to_pylist() if model.languages else [""] * len(batch)
        )
        predictions = np.full(len(batch), len(model.languages))
        confidence = np.zeros(len(batch))
        labels = np.zeros(0, np.int64)
        has_words = np.diff(words.bounds) > 0
        if has_words.any():
            scores = model.word_scores(words).take(words.indexes, axis=0)
            labels = viterbi_decode(scores, words.bounds, penalty)
            predictions[has_words], confidence[has_words] = _select_dominant_languages(
                words, scores, labels
            )
        run_offsets = find_run_offsets(offsets_to_parent_indices(words.bounds), labels)
        word_ends = words.starts + words.lengths()
        spans = pa.StructArray.from_arrays(
            [
                words.starts[run_offsets[:-1]],
                word_ends[run_offsets[1:] - 1],
                lang_codes.take(labels[run_offsets[:-1]]),
            ],
            ["start", "end", "lang"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": lang_codes.take(predictions),
                "score": confidence,
                "spans": to_lists(spans, np.searchsorted(run_offsets, words.bounds)),
            }
        )


def _select_dominant_languages(
    words: ScriptWords, scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dominant language and its score for each document with at least one word."""
    offsets = np.unique(words.bounds)
    parent_indices = offsets_to_parent_indices(offsets)
    doc_indices = np.arange(len(offsets) - 1)
    n_languages = scores.shape[1]
    letter_counts = np.bincount(
        parent_indices * n_languages + labels,
        words.lengths(),
        len(doc_indices) * n_languages,
    ).reshape(-1, n_languages)
    predictions = letter_counts.argmax(axis=1)
    log_likelihoods = np.add.reduceat(
        np.where((labels == predictions[parent_indices])[:, None], scores, 0),
        offsets[:-1],
        dtype=float,
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return predictions, letter_counts[doc_indices, predictions] / letter_counts.sum(
        axis=1
    ) * odds[doc_indices, predictions] / odds.sum(axis=1)
