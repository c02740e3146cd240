"""Jobs that apply each corpus operator, with its production settings, to the ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.languages import fit_languages, label_languages
from stockloom.llm.mixing import mix_sources, assign_weights_round_robin
from stockloom.llm.near_duplicates import jaccard_join
from stockloom.llm.ngram_scores import score_documents
from stockloom.llm.packing import pack_documents
from stockloom.llm.quality import assess_quality, select_trusted_documents
from stockloom.llm.repeats import find_repeats
from stockloom.llm.sharding import assign_shards, build_content_links
from stockloom.llm.tables import read_documents, read_labels
from stockloom.llm.token_store import read_token_store, write_token_store
from stockloom.llm.tokenization import load_word_vocabulary
from stockloom.sources.folders import resolve_output_folder


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A fifth of the ids are ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = label_languages(documents, fit_languages(documents.filter(~held_out)))
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and pass/fail flags, using documents labelled good and non-toxic as the trusted set."""
    documents = read_documents(spark, data_dir)
    assessed = assess_quality(
        documents, select_trusted_documents(documents, read_labels(spark, data_dir))
    )
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 200-byte substrings, and hash the remaining bytes."""
    annotated = find_repeats(read_documents(spark, data_dir))
    return annotated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_documents(spark, data_dir), load_word_vocabulary())
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    documents = read_documents(spark, data_dir)
    return mix_sources(documents, assign_weights_round_robin(documents)).taken()


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents."""
    return score_documents(read_documents(spark, data_dir))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as a token store, then read it back and return each document's position and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    write_token_store(read_documents(spark, data_dir), folder, load_word_vocabulary())
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating exact and near duplicates."""
    documents = read_documents(spark, data_dir)
    return assign_shards(documents, build_content_links(documents)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
