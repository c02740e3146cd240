"""Count word n-grams across a corpus and join the counts back to their occurrences.

A corpus has about as many distinct n-grams as words, so one row per n-gram would shuffle many times its
size. Instead, documents are stored in *blocks* of a few megabytes. Each block's distinct n-grams are shuffled
to the count table's partitions (*buckets*) as rows of packed columns (*packets*), and the counts are returned
in the same order, without keys. A frequent n-gram is shuffled once per block, not once per occurrence.

Block and bucket counts both grow with the corpus. Above about 100 GB, a packet would hold only a few n-grams and
a hot key's bucket would receive data from every block. Packets are then routed through *relays*, each of which
pre-aggregates the counts from one group of blocks for one range of buckets. The results are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.columns import document_key, text_or_empty
from stockloom.llm.kernels.arrays import (
    lengths_to_offsets,
    dense_ranks,
    from_binary,
    find_run_offsets,
    split_batches,
    to_binary,
    to_lists,
)
from stockloom.llm.kernels.words import hash_buckets, split_words
from stockloom.llm.runtime import store

# Maps a block's word hashes and document offsets to the hashes of the n-grams to count.
NgramExtractor = Callable[[np.ndarray, np.ndarray], np.ndarray]

WORDS_PER_BUCKET = 1 << 20
# Maximum number of buckets for a direct shuffle. Above this, packets are routed through relays.
DIRECT_BUCKETS = 1 << 14

_BLOCK_SCHEMA = "keys array<binary>, doc_ids array<long>, n_words long, bounds binary, vocabulary binary, indexes binary"
# The bucket represents the high bits of an n-gram's hash, so only the low 48 bits are shuffled with its count.
_ENTRY_DTYPES = {"low": "<u4", "middle": "<u2", "counts": "<u4"}
# Relay requests also include the bucket's index within the relay's range. Relay sums can exceed 32 bits.
_RELAY_REQUEST_DTYPES = _ENTRY_DTYPES | {"place": "<u2"}
_RELAY_FORWARD_DTYPES = _ENTRY_DTYPES | {"counts": "<i8"}
_RESPONSE_SCHEMA = "block long, bucket long, small binary, listed binary"
# Most response counts fit in one byte. This sentinel means the count is the next 64-bit value in ``listed``.
_COUNT_OVERFLOW_MARKER = 255


def build_word_blocks(documents: DataFrame) -> DataFrame:
    """Build one numbered ``block`` per row, lowercasing A-Z. Materialize the result so all steps see the same blocks."""
    texts = documents.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(_split_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def count_total_words(blocks: DataFrame) -> int:
    """Return the total word count across all blocks."""
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def decode_block_words(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and document offsets of one block."""
    indexes = (
        from_binary(block["indexes"], np.uint8)[0].reshape(4, -1).T.ravel().view("<u4")
    )
    return (
        from_binary(block["vocabulary"], np.uint64)[0].take(indexes),
        from_binary(block["bounds"], np.int64)[0],
    )


def look_up_counts(
    blocks: DataFrame,
    extract: NgramExtractor,
    buckets: int,
    reference: DataFrame | None = None,
) -> DataFrame:
    """For each ``block`` and ``bucket``, count its n-grams in ``reference`` if given, otherwise in the other blocks."""
    askers_count = reference is None
    source_blocks = blocks.withColumn("sender", F.col("block"))
    if not askers_count:
        source_blocks = source_blocks.unionByName(
            reference.withColumnRenamed("block", "sender"), allowMissingColumns=True
        )
    source_blocks = source_blocks.drop("keys", "doc_ids")
    if buckets > DIRECT_BUCKETS:
        return _look_up_through_relays(source_blocks, extract, buckets, askers_count)
    packets = source_blocks.mapInArrow(
        partial(_send_to_buckets, extract=extract, buckets=buckets),
        _schema(_ENTRY_DTYPES),
    )
    return _join_to_counts(packets, _ENTRY_DTYPES, askers_count)


def resolve_ngram_counts(
    hashes: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index into the block's distinct n-grams, and the looked-up count of each distinct n-gram."""
    return dense_ranks(hashes, np.argsort(hashes)), _decode_response_counts(responses)


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = split_words(pc.ascii_lower(batch["text"]))
        list_offsets = np.array([0, len(batch)])
        # Group the index bytes by significance (byte stream split) so the unused high bytes compress well.
        byte_planes = words.indexes.astype("<u4").view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "keys": to_lists(batch["key"], list_offsets),
                "doc_ids": to_lists(batch["doc_id"], list_offsets),
                "n_words": words.bounds[-1:],
                "bounds": [words.bounds.tobytes()],
                "vocabulary": [words.vocabulary_hashes().tobytes()],
                "indexes": [byte_planes.tobytes()],
            }
        )


def _join_to_counts(
    packets: DataFrame, parts: dict[str, str], askers_count: bool
) -> DataFrame:
    """Aggregate counts per bucket and return each requester's n-gram counts, excluding its own contribution."""

    def aggregate_bucket(bucket_packets: pa.Table) -> pa.Table:
        return _ReceivedPackets(bucket_packets, parts, askers_count).answers()

    return packets.groupBy("bucket").applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)


def _look_up_through_relays(
    source_blocks: DataFrame, extract: NgramExtractor, buckets: int, askers_count: bool
) -> DataFrame:
    """Look up counts with two-level aggregation. In the result, ``bucket`` identifies a range of buckets.

    The number of block groups equals the number of buckets per range, so a relay holds about as much data as
    a bucket. Fan-in and fan-out at each level then grow with the square root of the corpus size.
    """
    width = math.isqrt(buckets - 1) + 1

    def forward_requests(packets: pa.Table) -> pa.Table:
        received = _ReceivedPackets(packets, _RELAY_REQUEST_DTYPES, askers_count)
        keys = np.empty(len(received.totals), np.uint64)
        keys[received.ngrams] = received.keys
        target_buckets = packets["bucket"][0].as_py() * width + (
            keys >> np.uint64(48)
        ).view(np.int64)
        return pa.table(
            _packets(
                packets["relay"][0],
                target_buckets,
                _RELAY_FORWARD_DTYPES,
                keys,
                received.totals,
            )
        )

    def route_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
        return _ReceivedPackets(packets, _RELAY_REQUEST_DTYPES, askers_count).answers(
            beyond=_decode_response_counts(responses)
        )

    build_requests = partial(
        _send_to_relays, extract=extract, buckets=buckets, width=width
    )
    requests_by_relay = source_blocks.mapInArrow(
        build_requests, f"{_schema(_RELAY_REQUEST_DTYPES)}, relay long"
    ).groupBy("relay")
    bucket_requests = requests_by_relay.applyInArrow(
        forward_requests, _schema(_RELAY_FORWARD_DTYPES)
    )
    bucket_responses = store(
        _join_to_counts(bucket_requests, _RELAY_FORWARD_DTYPES, askers_count=True)
    )
    return requests_by_relay.cogroup(bucket_responses.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _send_to_buckets(
    batches: Iterator[pa.RecordBatch], extract: NgramExtractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    for block, hashes, counts in _iter_distinct_ngrams(batches, extract):
        yield pa.record_batch(
            _packets(
                block["block"][0],
                hash_buckets(hashes, buckets),
                _ENTRY_DTYPES,
                hashes,
                counts,
            )
        )


def _send_to_relays(
    batches: Iterator[pa.RecordBatch], extract: NgramExtractor, buckets: int, width: int
) -> Iterator[pa.RecordBatch]:
    for block, hashes, counts in _iter_distinct_ngrams(batches, extract):
        range_ids, bucket_offsets = np.divmod(hash_buckets(hashes, buckets), width)
        packets = _packets(
            block["block"][0],
            range_ids,
            _RELAY_REQUEST_DTYPES,
            hashes,
            counts,
            bucket_offsets,
        )
        block_group = xxhash.xxh3_64_intdigest(block["sender"].to_numpy()) % width
        yield pa.record_batch(
            packets | {"relay": packets["bucket"] * width + block_group}
        )


def _iter_distinct_ngrams(
    batches: Iterator[pa.RecordBatch], extract: NgramExtractor
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block with the sorted hashes of its distinct n-grams and their counts."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        hashes = np.sort(extract(*decode_block_words(block)))
        run_offsets = find_run_offsets(hashes)
        yield block, hashes[run_offsets[:-1]], np.diff(run_offsets)


def _schema(parts: dict[str, str]) -> str:
    return ", ".join(
        ["block long", "bucket long", *(f"{name} binary" for name in parts)]
    )


def _packets(
    sender_id: pa.Scalar,
    target_buckets: np.ndarray,
    parts: dict[str, str],
    hashes: np.ndarray,
    *other_fields: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    """Build the columns for one packet per distinct target bucket. ``target_buckets`` must be sorted ascending."""
    offsets = find_run_offsets(target_buckets)
    fields = zip(
        parts.items(), (hashes, hashes >> np.uint64(32), *other_fields), strict=True
    )
    return {
        "block": pa.repeat(sender_id, len(offsets) - 1),
        "bucket": target_buckets[offsets[:-1]],
        **{
            name: to_binary(values.astype(dtype), offsets)
            for (name, dtype), values in fields
        },
    }


def _decode_response_counts(responses: pa.Table) -> np.ndarray:
    """Decode the counts returned to one requester, in the order its n-grams were sent."""
    responses = responses.sort_by("bucket")
    counts = from_binary(responses["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = from_binary(responses["listed"], "<i8")[
        0
    ]
    return counts


class _ReceivedPackets:
    """Decoded packets for one bucket or relay. ``ngrams`` maps each entry to its n-gram's index in ``totals``."""

    def __init__(
        self, packets: pa.Table, parts: dict[str, str], askers_count: bool
    ) -> None:
        unpacked = {
            name: from_binary(packets[name], dtype) for name, dtype in parts.items()
        }
        self._packets = packets
        self._is_asking = packets["block"].is_valid()
        self._counts, self._bounds = unpacked["counts"]
        if not askers_count:
            self._counts = self._counts * np.repeat(
                ~self._is_asking.to_numpy(), np.diff(self._bounds)
            )
        self.keys = (
            unpacked["middle"][0].astype(np.uint64) << np.uint64(32)
            | unpacked["low"][0]
        )
        if "place" in unpacked:
            self.keys |= unpacked["place"][0].astype(np.uint64) << np.uint64(48)
        self.ngrams = dense_ranks(self.keys, np.argsort(self.keys))
        self.totals = np.bincount(self.ngrams, self._counts).astype("<i8")

    def answers(self, beyond: np.ndarray | int = 0) -> pa.Table:
        """For each request packet, return its n-grams' counts in the other packets plus the external counts in ``beyond``."""
        other_counts = (self.totals + beyond)[self.ngrams] - self._counts
        is_overflow = other_counts >= _COUNT_OVERFLOW_MARKER
        columns = {
            "block": self._packets["block"],
            "bucket": self._packets["bucket"],
            "small": to_binary(
                np.minimum(other_counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8),
                self._bounds,
            ),
            "listed": to_binary(
                other_counts[is_overflow], lengths_to_offsets(is_overflow)[self._bounds]
            ),
        }
        return pa.table(columns).filter(self._is_asking)
