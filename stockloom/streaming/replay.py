"""Replay a stored table through a streaming job in batches to backfill the job's tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockloom.functions.aggregates import fingerprint
from stockloom.sources.folders import is_complete
from stockloom.sources.tables import write_once

DEFAULT_BATCHES = 3

_QUANTILE_ACCURACY = 100


class Feed:
    """A replay source that writes a table to a landing folder in similarly sized batches, by ascending ``order_by``.

    Rows where that column is null go in the first batch. Batch boundaries are persisted, so a resumed run
    splits the table identically. Resuming with different data or a different batch count raises ``ValueError``.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: str,
        folder: str,
        num_batches: int = DEFAULT_BATCHES,
    ):
        self.batches = num_batches
        self._spark = df.sparkSession
        self._rows = df
        self._order = F.col(order_by)
        self._folder = folder
        self._borders = self._stored_borders()

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream with the source table's schema."""
        return self._spark.readStream.schema(self._rows.schema).parquet(
            f"{self._folder}/batch-*"
        )

    def deliver(self, batch_id: int) -> bool:
        """Write a batch to the landing folder unless it is already complete. Return whether it was written."""
        path = f"{self._folder}/batch-{batch_id}"
        is_new = not is_complete(self._spark, path)
        write_once(self._rows.filter(self._is_in(batch_id)), path)
        return is_new

    def _is_in(self, batch_id: int) -> Column:
        within_upper_bound = self._order <= F.lit(self._borders[batch_id])
        if batch_id == 0:
            return within_upper_bound | self._order.isNull()
        return within_upper_bound & (self._order > F.lit(self._borders[batch_id - 1]))

    def _stored_borders(self) -> list:
        path = f"{self._folder}/borders"
        probabilities = [
            (batch_id + 1) / self.batches for batch_id in range(self.batches)
        ]
        fingerprint_expr = fingerprint(*self._rows.columns)
        metadata = self._rows.agg(
            F.percentile_approx(self._order, probabilities, _QUANTILE_ACCURACY).alias(
                "cuts"
            ),
            F.max(self._order).alias("last"),
            fingerprint_expr.alias("content"),
            F.lit(self.batches).alias("batches"),
        )
        is_resumed = is_complete(self._spark, path)
        quantiles, max_value, stored_fingerprint, num_batches = write_once(
            metadata, path
        ).first()
        if is_resumed and (stored_fingerprint, num_batches) != (
            self._rows.agg(fingerprint_expr).first()[0],
            self.batches,
        ):
            raise ValueError(
                f"{self._folder} holds another replay, of other rows or in another number of batches"
            )
        return [*quantiles[:-1], max_value] if quantiles else [None] * self.batches


def replay(
    feeds: Sequence[Feed], job: Callable[..., DataStreamWriter], checkpoint_path: str
) -> None:
    """Write the feeds one batch at a time, running ``job`` on the available data after each batch.

    ``job`` receives one stream per feed. It runs only between writes, so it never sees a partial batch.
    Calling this again after an interruption resumes from the stream's checkpoint.
    """
    (num_batches,) = {feed.batches for feed in feeds}
    for batch_id in range(num_batches):
        newly_written = [feed.deliver(batch_id) for feed in feeds]
        if any(newly_written) or batch_id == num_batches - 1:
            run_available_now(job(*(feed.stream() for feed in feeds)), checkpoint_path)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Run a streaming job until it has processed all currently available data."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
