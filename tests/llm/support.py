"""Small test corpora and helpers. All texts are synthetic, generated from random syllables."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df, physical_plan, sample_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "spans",
    "words",
    "bucket",
    "node",
    "shard",
    "original",
    "n_words",
    "added",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "su",
    "ter",
    "van",
    "bré",
    "ost",
    "un",
    "dil",
    "pa",
    "zo",
    "gri",
    "fen",
    "ul",
    "ña",
)


def words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(
    seed: object, length: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a deterministic text of ``length`` words, twelve per line."""
    rng = random.Random(str(seed))
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )
    return "".join(
        word + ("\n" if index % 12 == 11 else " ")
        for index, word in enumerate(random_words)
    ).rstrip()


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; blank, tiny, periodic and very long texts; and duplicate ids and rows."""
    duplicate_row = (7, generate_text("twice", 80), "xx", "b", 1)
    return [
        (1, None, None, None, None),
        (2, "", "xx", "a", 0),
        (3, " \t\r\n\x0b\x0c ", "xx", "a", 7),
        (4, "One", "xx", None, 3),
        (5, "oNE ", None, "a", 4),
        (6, "É x y\x85z\x1c 🙂 中文 <|endoftext|> it's #1 \x00", "yy", "é", -1),
        duplicate_row,
        duplicate_row,
        (8, generate_text("first of id", 60), "xx", "a", 1),
        (8, generate_text("second of id", 70), "xx", "b", 1),
        (None, generate_text("no id", 90), "xx", "a", 1),
        (None, None, None, None, None),
        (-(2**63), "ab " * 30_000, "xx", "b", 1),
        (2**63 - 1, generate_text("long", 60_000), "xx", "c", 1),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(partitions)
        .withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})
    )


def read_sample_rows(scale: str = "sf0.001", table: str = "documents") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()
    ]


def reference_token_ids(
    texts: Iterable[str | None],
    tokenizer_file: str = "word_bpe_49k.json",
    eos_id: int = 2,
) -> list[bytes]:
    """Encode each text directly with the tokenizer and return its ids plus the EOS id as little-endian uint32 bytes."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def assert_no_python_udf_or_cross_join(df: DataFrame) -> None:
    """Fail if the physical plan of ``df`` runs Python on the executors or contains a cross join."""
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
    )
