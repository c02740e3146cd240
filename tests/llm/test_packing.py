"""Test sequence packing round trips and Hilbert curve ordering."""

import itertools
import zlib

import numpy as np
import pytest

from stockloom.llm import queries
from stockloom.llm.kernels.hilbert import hilbert_keys
from stockloom.llm.packing import assemble_sequences, pack_documents
from stockloom.llm.tokenization import load_word_vocabulary
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    reference_token_ids,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of, sample_folder


def sort_and_validate_pieces(pieces, sequence_length):
    """Return the pieces sorted by position, asserting that they fill their sequences without gaps or overlaps."""
    pieces, position = (
        sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)),
        0,
    )
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    return pieces


def test_sample_corpus_is_fully_packed_with_similar_documents_adjacent(
    spark, many_partitions
):
    rows_by_id = {row[0]: row for row in read_sample_rows("sf0.01")}
    token_ids = dict(
        zip(rows_by_id, reference_token_ids(row[1] for row in rows_by_id.values()))
    )
    pieces = sort_and_validate_pieces(
        queries.sequence_packing(spark, sample_folder("sf0.01")).collect(), 4096
    )
    packed_counts = dict.fromkeys(rows_by_id, 0)
    for piece in pieces:
        assert (piece.start, 4 * piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        packed_counts[piece.doc_id] += piece.length
    assert all(
        4 * packed_counts[doc_id] == len(token_ids[doc_id]) for doc_id in rows_by_id
    )

    def same_language_neighbour_rate(doc_ids):
        return np.mean(
            [
                rows_by_id[left][2] == rows_by_id[right][2]
                for left, right in itertools.pairwise(doc_ids)
            ]
        )

    packed_doc_ids = [piece.doc_id for piece in pieces if piece.start == 0]
    assert (
        same_language_neighbour_rate(packed_doc_ids)
        > same_language_neighbour_rate(sorted(rows_by_id)) + 0.25
    )


def test_edge_cases_round_trip_through_pieces_and_sequences(spark):
    rows = edge_case_rows()
    packed_df = pack_documents(
        make_documents_df(spark, rows), load_word_vocabulary(), sequence_length=100
    )
    pieces = sort_and_validate_pieces(packed_df.collect(), 100)
    documents = []
    for piece in pieces:
        documents.append(
            (piece.doc_id, (documents.pop()[1] if piece.start else b"") + piece.ids)
        )
    assert_same_rows(
        documents,
        zip((row[0] for row in rows), reference_token_ids(row[1] for row in rows)),
    )
    sequences = [
        ids
        for _, ids in rows_of(
            assemble_sequences(packed_df, 100, pad_id=7), "sequence_id", "ids"
        )
    ]
    token_stream = b"".join(piece.ids for piece in pieces)
    assert {len(ids) for ids in sequences} == {400}
    assert b"".join(sequences) == token_stream + b"\x07\0\0\0" * (
        -len(token_stream) // 4 % 100
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = read_sample_rows()
    packed_df, repartitioned_df = (
        pack_documents(
            make_documents_df(spark, rows[::step], 4 + 3 * step), load_word_vocabulary()
        )
        for step in (1, -1)
    )
    assert rows_of(packed_df) == rows_of(repartitioned_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents_df(spark, []), load_word_vocabulary()).collect()
        == []
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys((cells + 0.5) / (1 << bits), bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}
