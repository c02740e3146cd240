"""Document column expressions shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_sanitized_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text and malformed UTF-8 so Python workers can read it."""
    return documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it.

    Aliasing a column is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key(*extra_columns: str) -> Column:
    """Build a 16-byte document join key from the id and a hash of the id, text and ``extra_columns``.

    Different ids never share a key, so duplicate texts don't cause partition skew. The hash
    distinguishes rows with null or duplicate ids.
    """
    key_parts = (
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        F.xxhash64("doc_id", "text", *extra_columns),
    )
    return F.unhex(F.concat(*(F.lpad(F.hex(part), 16, "0") for part in key_parts)))


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``documents`` to ``results``, which must have at most one row per document ``key``."""
    join_key = f"key_{uuid.uuid4().hex}"
    result_columns = [name for name in results.columns if name != "key"]
    keyed_documents = documents.withColumn(join_key, document_key()).drop(
        *result_columns
    )
    return keyed_documents.join(
        results.withColumnRenamed("key", join_key), join_key, "left"
    ).drop(join_key)
