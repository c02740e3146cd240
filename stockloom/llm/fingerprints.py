"""Text fingerprints that can be diffed to recover added and removed paragraph digests.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is inserted into one cell in each of three hash tables. A cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels all common paragraphs,
so a small sketch can represent the difference between texts of any length. Only non-empty cells are stored.

Implemented entirely with column expressions, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.columns import WORD_PATTERN, bind, text_or_empty

# Cells per hash table. Usually enough to decode up to about 60 differing paragraphs.
DEFAULT_SKETCH_WIDTH = 32

_NUM_HASH_TABLES = 3
_PEELING_PASSES = 24
# Each retry quadruples the sketch width. The last has far more cells than a text can have paragraphs.
_MAX_RETRIES = 20
_CHANGES_TYPE = "array<struct<digest: bigint, sign: int>>"


def add_fingerprints(df: DataFrame, width: int = DEFAULT_SKETCH_WIDTH) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text.

    A paragraph is a line containing at least one word. Paragraph order and duplicates are ignored, and
    identical texts have identical fingerprints. Null text is treated as empty. A fingerprint has at
    most ``3 * width`` cells regardless of text length.
    """
    return df.withColumn(
        "fingerprint", fingerprint(build_text_summary(text_or_empty(), width), width)
    )


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Compare the texts in ``old_col`` and ``new_col`` and add the ``diff_summaries`` fields as columns."""
    diff = diff_summaries(
        build_text_summary(text_or_empty(old_col), width),
        build_text_summary(text_or_empty(new_col), width),
        width,
    )
    fields = ("removed", "added", "likeness", "retries")
    # Explode a single-element array so the diff is evaluated once rather than once per field.
    diff_df = df.select(
        F.struct(*df.drop(*fields)).alias("original"), F.inline(F.array(diff))
    )
    return diff_df.select("original.*", *fields)


def paragraph_digest(paragraph: Column) -> Column:
    """Return the 64-bit digest that identifies a paragraph in ``diff_summaries`` results."""
    return F.xxhash64(paragraph)


def build_text_summary(text: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Build a struct of a text's distinct paragraph ``digests`` and their ``sketch``."""
    paragraphs = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        F.array_distinct(F.transform(paragraphs, paragraph_digest)),
        lambda digests: F.struct(
            digests.alias("digests"),
            _build_sketch(digests, F.lit(width)).alias("sketch"),
        ),
    )


def fingerprint(summary: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Serialize a summary's sketch as its width followed by hex ``cell:count:digests:checksums`` for each cell."""
    cells = F.transform(
        summary.sketch,
        lambda cell: F.concat_ws(
            ":",
            *(
                F.hex(cell[field])
                for field in ("cell", "count", "digests", "checksums")
            ),
        ),
    )
    return F.concat_ws(" ", F.lit(f"iblt{width}"), cells)


def parse_fingerprint(serialized: Column) -> Column:
    """Parse a ``fingerprint`` string back into a sketch."""

    def parse_cell(fields: Column) -> Column:
        cell_index, count, digests, checksums = (
            F.conv(fields[i], 16, -10).cast("long") for i in range(4)
        )
        return _make_cell(cell_index, count.cast("int"), digests, checksums)

    return F.transform(
        F.regexp_extract_all(serialized, F.lit(r" (\S+)")),
        lambda cell: bind(F.split(cell, ":"), parse_cell),
    )


def decode(
    old_sketch: Column, new_sketch: Column, width: Column | int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Decode the paragraph changes between two sketches, or return null if there are too many for the width.

    Each change has a ``digest`` and a ``sign``: 1 if removed, -1 if added. Decoding repeatedly peels pure
    cells (those with a single digest). Removing that digest from its other cells can make them pure too.
    """
    width = F.lit(width)

    def decode_pure_cells(cells: Column) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (cell.checksums == _checksum(cell.digests)),
        )
        return F.array_distinct(
            F.transform(
                pure_cells, lambda cell: _make_change(cell.digests, cell["count"])
            )
        )

    def peel(state: Column, _: Column) -> Column:
        def subtract_changes(changes: Column) -> Column:
            deltas = F.flatten(
                F.transform(
                    changes,
                    lambda change: _digest_to_cells(change.digest, -change.sign, width),
                )
            )
            remaining = F.when(
                F.size(changes) > 0, _merge_cells(F.concat(state.cells, deltas))
            )
            return F.struct(
                remaining.alias("cells"),
                F.concat(state.changes, changes).alias("changes"),
            )

        return F.when(
            F.size(state.cells) > 0,
            bind(decode_pure_cells(state.cells), subtract_changes),
        ).otherwise(state)

    negated = F.transform(
        new_sketch, lambda cell: cell.withField("count", -cell["count"])
    )
    initial_state = F.struct(
        _merge_cells(F.concat(old_sketch, negated)).alias("cells"),
        F.array().cast(_CHANGES_TYPE).alias("changes"),
    )
    passes = F.sequence(F.lit(1), F.lit(_PEELING_PASSES))
    return F.aggregate(
        passes,
        initial_state,
        peel,
        lambda state: F.when(F.size(state.cells) == 0, state.changes),
    )


def diff_summaries(
    old_summary: Column, new_summary: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Diff two text summaries by decoding their sketches, retrying with wider sketches on failure.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs; ``likeness``, the
    Jaccard similarity of the paragraph sets (1 if both are empty); and the number of ``retries``.
    """

    def compare(old: Column, new: Column) -> Column:
        def try_decode(state: Column, retry: Column) -> Column:
            def decode_at_width(sketch_width: Column) -> Column:
                sketches = (
                    F.when(retry == 0, summary.sketch).otherwise(
                        _build_sketch(summary.digests, sketch_width)
                    )
                    for summary in (old, new)
                )
                return F.struct(
                    decode(*sketches, sketch_width).alias("changes"),
                    retry.alias("retries"),
                )

            retry_width = F.call_function(
                "shiftleft", F.lit(width).cast("long"), 2 * retry
            )
            return F.when(
                state.changes.isNull(), bind(retry_width, decode_at_width)
            ).otherwise(state)

        def build_result(state: Column) -> Column:
            changes = F.coalesce(
                state.changes, F.raise_error("the widest sketch could not be decoded")
            )
            removed, added = (
                F.sort_array(F.filter(changes, _has_sign(sign)).digest)
                for sign in (1, -1)
            )
            similarity = F.try_divide(
                F.size(old.digests) - F.size(removed),
                F.size(old.digests) + F.size(added),
            )
            return F.struct(
                removed.alias("removed"),
                added.alias("added"),
                F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
                state.retries.alias("retries"),
            )

        initial_state = F.struct(
            F.lit(None).cast(_CHANGES_TYPE).alias("changes"), F.lit(0).alias("retries")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_RETRIES)),
            initial_state,
            try_decode,
            build_result,
        )

    return F.zip_with(F.array(old_summary), F.array(new_summary), compare)[0]


def _has_sign(sign: int) -> Callable[[Column], Column]:
    return lambda change: change.sign == sign


def _make_change(digest: Column, sign: Column) -> Column:
    return F.struct(digest.alias("digest"), sign.alias("sign"))


def _make_cell(
    cell_index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        cell_index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checksums"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _digest_to_cells(digest: Column, sign: Column, width: Column) -> Column:
    """Return one cell entry per hash table for a paragraph digest."""
    cell_indices = (
        F.pmod(F.xxhash64(digest, F.lit(table)), width) * _NUM_HASH_TABLES + table
        for table in range(_NUM_HASH_TABLES)
    )
    return F.array(
        *(
            _make_cell(cell_index, sign, digest, _checksum(digest))
            for cell_index in cell_indices
        )
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _merge_cells(
        F.flatten(
            F.transform(
                digests, lambda digest: _digest_to_cells(digest, F.lit(1), width)
            )
        )
    )


def _merge_cells(entries: Column) -> Column:
    """Aggregate entries by cell index, in ascending order, and drop cells that cancel to zero."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xors = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checksums")
        )
        return _make_cell(acc.cell, acc["count"] + entry["count"], *xors)

    def merge_sorted(sorted_entries: Column) -> Column:
        def aggregate_runs(run_ends: Column) -> Column:
            def aggregate_run(start: Column, end: Column) -> Column:
                return F.aggregate(
                    F.slice(sorted_entries, start + 2, end - start - 1),
                    F.get(sorted_entries, start),
                    add_entry,
                )

            return F.zip_with(F.array_prepend(run_ends, 0), run_ends, aggregate_run)

        def get_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry.cell.eqNullSafe(F.get(sorted_entries, index + 1).cell), index + 1
            )

        return bind(
            F.array_compact(F.transform(sorted_entries, get_run_end)), aggregate_runs
        )

    cells = bind(F.sort_array(entries), merge_sorted)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0) | (cell.digests != 0) | (cell.checksums != 0),
    )
