"""Tests comparing column expressions with exact arithmetic, published tables and reference implementations."""

import csv
import io
import itertools
import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockloom.functions.aggregates import fingerprint, sample_stddev
from stockloom.functions.arithmetic import rounded_ratio
from stockloom.functions.csv_fields import parse_field, split_fields
from stockloom.functions.heavy_hitters import summarise_partition
from stockloom.functions.keys import null_safe_isin
from stockloom.sources import schemas
from tests.support import day, make_df, rows_of


@pytest.mark.parametrize("places", [1, 4])
def test_rounded_ratio_rounds_exact_quotient_once(spark, places):
    rng = random.Random(places)
    cases = [
        (123_449, 1_000_000),
        (1, 20_000),
        (-1, 20_000),
        (1, -20),
        (12_345 * 10**17 - 1, 10**22),
    ]
    cases += [
        (rng.randint(-999, 999), rng.choice([-160, 7, 20, 32, 800, 999]))
        for _ in range(300)
    ]
    df = make_df(spark, "a decimal(26,2), b decimal(26,2)", cases)
    for a, b, quotient in df.withColumn(
        "q", rounded_ratio("a", "b", 24, places)
    ).collect():
        exact = Fraction(a) / Fraction(b) * 10**places
        assert quotient * 10**places == math.copysign(
            math.floor(abs(exact) + Fraction(1, 2)), exact
        )


def test_rounded_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = make_df(spark, "a int, b int", [(1, 0), (1, None), (None, 1)])
    assert rows_of(df.select(rounded_ratio("a", "b", 5, 4))) == [(None,)] * 3


def test_sample_stddev_is_exact_for_constant_and_large_values(spark):
    large_values = [2**31 - 1, 2**31 - 2, 2**31 - 4] * 5
    records = (
        [("constant", 3)] * 49
        + [("huge", value) for value in large_values]
        + [("single", 5), ("single", None)]
    )
    result = dict(
        make_df(spark, "k string, v int", records)
        .groupBy("k")
        .agg(sample_stddev("v"))
        .collect()
    )
    assert result == {
        "constant": 0.0,
        "huge": pytest.approx(statistics.stdev(large_values), rel=1e-14),
        "single": None,
    }


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*records):
        return (
            make_df(spark, "a int, b int", records)
            .agg(fingerprint("a", "b"))
            .first()[0]
        )

    assert (
        compute_fingerprint((1, None), (2, 3))
        == compute_fingerprint((2, 3), (1, None))
        != compute_fingerprint((None, 1), (2, 3))
    )


def test_null_safe_isin_matches_null_only_when_listed(spark):
    df = make_df(spark, "date date", [(1,), (2,), (None,)])
    assert rows_of(df.where(null_safe_isin("date", [day(2), None]))) == [
        (None,),
        (day(2),),
    ]
    assert rows_of(df.where(null_safe_isin("date", []))) == []


def test_split_fields_parses_well_formed_csv_and_rejects_malformed_lines(spark):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in itertools.product('a",', repeat=length)
    ]
    df = make_df(spark, "line string", [(line,) for line in lines])
    for line, fields in df.withColumn("fields", split_fields(F.col("line"))).collect():
        lenient_fields = next(csv.reader(io.StringIO(line)))
        quoting_variants = [
            ['"' + f.replace('"', '""') + '"'] + [f] * set(f).isdisjoint('",')
            for f in lenient_fields
        ]
        is_well_formed = any(
            ",".join(candidate) == line
            for candidate in itertools.product(*quoting_variants)
        )
        assert fields == (lenient_fields if is_well_formed else None), line


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            schemas.INT,
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1\n", "1.0", "1,250", ""],
        ),
        (
            schemas.FRACTION,
            {"0.00005": Decimal("0.0001"), "-1": Decimal(-1)},
            ["9.99995", "1e-2", ".5", "5.", "NaN"],
        ),
        (
            schemas.DATE,
            {"2024-02-29": day(60)},
            ["2023-02-29", "2024-1-1", "0000-01-01", "2024-01-01T00"],
        ),
        (schemas.FLAG, {"TrUe": True, "false": False}, ["yes", "1", "t"]),
    ],
)
def test_parse_field_is_strict(spark, data_type, readable, unreadable):
    df = make_df(spark, "text string", [(text,) for text in [*readable, *unreadable]])
    parsed = dict(
        df.withColumn("value", parse_field(F.col("text"), data_type)).collect()
    )
    assert parsed == readable | dict.fromkeys(unreadable)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.sampled_from("abcdefgh"), st.integers(1, 50)),
        min_size=40,
    )
)
def test_heavy_hitter_summary_preserves_totals_and_meets_error_bound(records):
    pdf = pd.DataFrame(records, columns=["period", "item", "weight"])
    num_counters = 3
    (summary,) = summarise_partition(
        (pdf[i : i + 1] for i in range(len(pdf))), num_counters
    )
    for period, period_pdf in pdf.groupby("period"):
        period_summary = summary[summary["period"] == period]
        total = period_pdf["weight"].sum()
        estimates = period_summary.dropna().set_index("item")["weight"]
        assert period_summary["weight"].sum() == total
        assert len(estimates) == min(num_counters, period_pdf["item"].nunique())
        for item, weight in period_pdf.groupby("item")["weight"].sum().items():
            assert 0 <= weight - estimates.get(item, 0) <= total / (num_counters + 1)
