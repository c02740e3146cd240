"""Parse and validate uploaded CSV files, ingested as one row per line.

Lines are parsed without a shuffle and counted per file with partial aggregates, so even a single
very large upload stays distributed across the cluster.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.execution import broadcast_if_small, materialize, force_sort_merge_join
from stockloom.functions.aggregates import sum_money
from stockloom.functions.arithmetic import is_true, null_to_zero
from stockloom.functions.csv_fields import parse_field, split_fields
from stockloom.functions.keys import all_not_null
from stockloom.operators.cleaning import (
    SALE_KEY,
    fill_defaults,
    first_per_key,
    is_valid_sale,
)
from stockloom.sieve import KeyBloomFilter
from stockloom.sources import schemas
from stockloom.sources.schemas import PAIR_DAY

HEADER_LINE = 1

# Candidate types for schema inference, narrowest first.
_INFERABLE_TYPES = {
    "bigint": schemas.LONG,
    "double": schemas.DOUBLE,
    "boolean": schemas.FLAG,
    "date": schemas.DATE,
}


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` by position into the columns of ``schema`` and add a ``line_status``.

    The status is 'header', 'good' or 'bad'. A line is 'bad' if it has malformed quoting, the wrong
    number of fields, or a non-empty field that can't be parsed as its type.
    """
    raw_fields = {
        field.name: F.get("_fields", position) for position, field in enumerate(schema)
    }
    is_parseable = reduce(
        and_,
        ((text == "") | F.col(name).isNotNull() for name, text in raw_fields.items()),
    )
    status = (
        F.when(F.col("line_no") == HEADER_LINE, "header")
        .when((F.size("_fields") == len(schema)) & is_parseable, "good")
        .otherwise("bad")
    )
    return (
        lines.withColumn("_fields", split_fields(F.col("line_text")))
        .withColumns(
            {
                field.name: parse_field(raw_fields[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("line_status", status)
        .drop("_fields")
    )


def summarize_file_validation(parsed: DataFrame) -> DataFrame:
    """Count data lines and malformed lines per file, and report the first malformed line number."""
    is_malformed = F.col("line_status") == "bad"
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("line_status") != "header").alias("data_lines"),
        F.count_if(is_malformed).alias("bad_lines"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
    )


def filter_valid_file_records(parsed: DataFrame) -> DataFrame:
    """Return the records from files with no malformed lines, so that each file load is all-or-nothing."""
    failed_files = (
        parsed.filter(F.col("line_status") == "bad").select("file_name").distinct()
    )
    return parsed.filter(F.col("line_status") == "good").join(
        broadcast_if_small(failed_files), "file_name", "left_anti"
    )


def sales_load_report(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Report each file's validation summary with the rows, units and profit loaded from it."""
    totals = loaded.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.sum("quantity").alias("loaded_units"),
        sum_money("profit").alias("loaded_profit"),
    )
    report = summarize_file_validation(parsed).join(totals, "file_name", "left")
    return report.withColumns(
        {
            name: null_to_zero(name)
            for name in ("loaded_rows", "loaded_units", "loaded_profit")
        }
    )


def clean_records(parsed: DataFrame) -> DataFrame:
    """Deduplicate well-formed sales, keeping the first by file name and line, then drop invalid sales."""
    well_formed = parsed.filter(F.col("line_status") == "good").drop("line_text")
    deduplicated = first_per_key(
        well_formed, SALE_KEY, ["file_name", "line_no", "line_id"]
    )
    return fill_defaults(deduplicated.filter(is_valid_sale())).select(
        "file_name", "line_no", *schemas.SALES.names
    )


def parse_recounts(lines: DataFrame) -> DataFrame:
    """Parse stock recounts. A well-formed line with a null date, store or product gets the status 'no_key'."""
    status = F.col("line_status")
    has_null_key = (status == "good") & ~all_not_null(*PAIR_DAY)
    return parse_lines(lines, schemas.INVENTORY).withColumn(
        "line_status", F.when(has_null_key, "no_key").otherwise(status)
    )


def latest_recounts(parsed: DataFrame) -> DataFrame:
    """Return the last valid recount ingested for each store, product and date, using the inventory schema."""
    valid_recounts = parsed.filter(F.col("line_status") == "good")
    return first_per_key(valid_recounts, PAIR_DAY, [F.desc("line_id")]).select(
        *schemas.INVENTORY.names
    )


def label_changes(
    merged: DataFrame, original: DataFrame, recounts: DataFrame
) -> DataFrame:
    """Add a ``change_kind`` to each merged inventory row: 'inserted', 'updated' or 'unchanged'.

    Only recounted keys can differ, so only those are looked up in the original table. A Bloom filter
    excludes nearly all other rows of both tables from the joins, which avoids shuffling them.
    """
    keys = list(PAIR_DAY)
    values = F.struct(*(name for name in schemas.INVENTORY.names if name not in keys))
    bloom_filter = KeyBloomFilter(recounts, keys)
    (old_candidates, _), (new_candidates, unmatched) = bloom_filter.split(
        original
    ), bloom_filter.split(merged)
    old_values = old_candidates.join(
        broadcast_if_small(recounts), keys, "left_semi"
    ).select(*keys, values.alias("_before"))
    lookup = materialize(
        recounts.select(*keys, F.lit(True).alias("_recounted")).join(
            old_values, keys, "left"
        )
    )
    change_kind = (
        F.when(F.col("_recounted") & F.col("_before").isNull(), "inserted")
        .when(values != F.col("_before"), "updated")
        .otherwise("unchanged")
    )
    compared = new_candidates.join(broadcast_if_small(lookup), keys, "left")
    unchanged = unmatched.withColumn("change_kind", F.lit("unchanged"))
    return compared.select(
        *merged.columns, change_kind.alias("change_kind")
    ).unionByName(unchanged)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values in each column of each file.

    Lines with malformed quoting, or a different field count from the header, are skipped. Fields are
    profiled per field count before being matched to the header, so the join runs on aggregated data.
    """
    value = F.col("value")
    is_header = F.col("line_no") == HEADER_LINE
    join_keys = ["file_name", "width", "position"]
    type_checks = [
        F.bool_and((value == "") | parse_field(value, data_type).isNotNull()).alias(
            f"fits_{name}"
        )
        for name, data_type in _INFERABLE_TYPES.items()
    ]
    profiles = (
        _explode_fields(lines.filter(~is_header))
        .groupBy(*join_keys)
        .agg(
            F.count_if(value != "").alias("value_count"),
            F.count_if(value == "").alias("empty_count"),
            *type_checks,
        )
    )
    headers = _explode_fields(
        first_per_key(lines.filter(is_header), ["file_name"], ["line_id"])
    )
    has_values = is_true(F.col("value_count") > 0)
    candidate_types = [
        F.when(has_values & F.col(f"fits_{name}"), name) for name in _INFERABLE_TYPES
    ]
    return headers.join(force_sort_merge_join(profiles), join_keys, "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        value.alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        null_to_zero("value_count").alias("value_count"),
        null_to_zero("empty_count").alias("empty_count"),
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    split = lines.select("file_name", split_fields(F.col("line_text")).alias("fields"))
    return split.select(
        "file_name",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("position", "value"),
    )
