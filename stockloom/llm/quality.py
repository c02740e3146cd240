"""Document quality filtering with text heuristics and an n-gram likelihood ratio of trusted text to the raw corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small
from stockloom.llm.columns import (
    WORD_PATTERN,
    join_document_results,
    bind,
    document_key,
    text_or_empty,
    extract_words,
)
from stockloom.llm.runtime import store

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and parameters of the n-gram scoring model."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    min_score: float = -0.1
    """In nats per n-gram. At 0 a text fits both models equally; the margin allows for noise in short texts."""
    longest_ngram: int = 2
    buckets: int = 1 << 16
    """Number of hash buckets per n-gram length."""
    smoothing: float = 5.0
    """Pseudocount added to every bucket of both models to downweight rare n-grams."""


def assess_quality(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, a likelihood-ratio score and pass/fail flags to every document.

    * ``n_words`` and ``word_chars``: number of words, and of code points in those words.
    * ``n_symbols``: number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: number of words inside windows that occur more than once in the text.
    * ``score``: mean of ``ngram_weights`` over the text's n-grams.
    * ``base_failed``: whether the text has too few words or too many repeated words.
    * ``kept``: whether the text passes both the base rules and the score threshold.

    Null or empty text gets zero counts and a null score, and is not kept. If ``trusted`` contains no words,
    all scores are 0, so only the base rules apply. Identical texts get identical results regardless of id.
    """
    stats = _text_statistics(text_or_empty(), rules.repeat_window)
    with_stats = documents.drop(*_STATISTIC_COLUMNS).select(
        "*", F.inline(F.array(stats))
    )
    base_failed = _fails_base_rules(F.col("n_words"), F.col("n_repeat_words"), rules)
    return join_document_results(
        with_stats, _compute_quality_scores(documents, trusted, rules)
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed
            & F.coalesce(F.col("score") >= rules.min_score, F.lit(False)),
        }
    )


def drop_low_quality_documents(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    wrapped = documents.select("doc_id", "text", F.struct("*").alias("original"))
    return assess_quality(wrapped, trusted, rules).filter("kept").select("original.*")


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with a ``quality`` of 1 and not flagged as ``toxic``."""
    trusted_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return documents.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def ngram_weights(
    corpus: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the log-likelihood ratio of trusted text to the corpus for each n-gram hash ``bucket``.

    Both multinomials are fitted on deduplicated texts, so duplicates do not affect the weights.
    Corpus counts are scaled to the trusted total before smoothing, so both share a denominator. They also
    exclude the occurrence being scored (leave-one-out); otherwise every rare word would penalize its own document.
    """

    def count_ngrams(texts: DataFrame, count_col: str) -> DataFrame:
        # Materialize each side's counts to free its shuffle files before the other side's take up disk.
        distinct_texts = texts.select("text").distinct()
        return store(
            _hashed_ngrams(distinct_texts, rules)
            .groupBy("bucket")
            .agg(F.count("*").alias(count_col))
        )

    counts = store(
        count_ngrams(corpus, "raw")
        .join(count_ngrams(trusted, "trusted"), "bucket", "full")
        .fillna(0)
    )
    scale = counts.agg(F.try_divide(F.sum("trusted"), F.sum("raw"))).first()[0] or 0.0
    leave_one_out_count = F.greatest(F.col("raw") - 1, F.lit(0))
    ratio = (F.col("trusted") + rules.smoothing) / (
        leave_one_out_count * scale + rules.smoothing
    )
    return counts.select("bucket", F.log(ratio).alias("weight"))


def _compute_quality_scores(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the mean weight per document key, summing integer millionths so the result is order-independent."""
    weights = ngram_weights(documents, trusted, rules).withColumn(
        "weight", F.rint(F.col("weight") * 1e6).cast("long")
    )
    return (
        _hashed_ngrams(
            documents.select(document_key().alias("key"), "text"), rules, "key"
        )
        .join(
            broadcast_if_small(weights, rules.buckets * rules.longest_ngram), "bucket"
        )
        .groupBy("key")
        .agg((F.sum("weight") / F.count("*") / 1e6).alias("score"))
    )


def _hashed_ngrams(texts: DataFrame, rules: QualityRules, *keep_cols: str) -> DataFrame:
    """Return one row per n-gram with ``keep_cols`` and its hash ``bucket``. Each length has its own bucket range."""
    tokenized = texts.select(*keep_cols, extract_words(text_or_empty()).alias("words"))
    lengths = range(1, rules.longest_ngram + 1)
    shifted = [
        F.slice("words", length, F.size("words")).alias(f"word{length}")
        for length in lengths
    ]
    buckets = [
        F.when(
            F.col(f"word{length}").isNotNull(),
            F.pmod(
                F.xxhash64(*(f"word{position}" for position in lengths[:length])),
                F.lit(rules.buckets),
            )
            + (length - 1) * rules.buckets,
        )
        for length in lengths
    ]
    windows = tokenized.select(*keep_cols, F.inline(F.arrays_zip(*shifted)))
    return windows.select(
        *keep_cols, F.explode(F.array(*buckets)).alias("bucket")
    ).filter(F.col("bucket").isNotNull())


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _text_statistics(text: Column, window_size: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            bind(lines, _count_duplicates),
            _count_repeated_words(words, window_size),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_STATISTIC_COLUMNS, values)
            )
        )

    return bind(extract_words(text), compute_statistics)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a sliding window whose 64-bit hash occurs more than once in the same text."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.hash == F.get(sorted_entries, i - 1).hash) | (
                entry.hash == F.get(sorted_entries, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(window_size), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            bind(
                bind(F.sort_array(entries), find_duplicate_starts), count_covered_words
            )
        )

    return F.when(
        F.size(words) > window_size,
        bind(_window_hashes(words, window_size), count_from_hashes),
    ).otherwise(0)


def _window_hashes(words: Column, window_size: int) -> Column:
    """Hash every sliding window by hashing each word once, then repeatedly combining pairs of span hashes."""

    def combine_hashes(span_hashes: Column, step: int) -> Column:
        count = F.size(span_hashes) - step
        return F.zip_with(
            F.slice(span_hashes, 1, count),
            F.slice(span_hashes, step + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    span_length = 1
    while span_length < window_size:
        step = min(span_length, window_size - span_length)
        hashes = bind(hashes, partial(combine_hashes, step=step))
        span_length = span_length + step
    return hashes
