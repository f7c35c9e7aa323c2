"""A keyed table kept current from a stream, one micro-batch at a time.

Every merge used with it is an order-insensitive reduction by version
(min/max by ``(fetched_at, response_id)``): merging merged rows again, in
any grouping, gives the same table.  So a batch never rewrites the table.
Its records are reduced once and written as ``tier=0/batch=<id>``.  Every
``fan_in`` folders of one tier are merged into one of the next, named after
their last batch, so a record is rewritten once per tier: a number of times
that grows with the logarithm of the number of batches.  Replaying a batch
after a failure rewrites the same folders.  No folder is replaced by later
batches, so the table as of any batch can be read from a few of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlkit.session import newest


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 merge: Callable[[DataFrame], DataFrame] | None, fan_in: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.merge = merge
        self.fan_in = fan_in

    def _folder(self, tier: int, batch_id: int) -> str:
        return f"{self.path}/tier={tier}/batch={batch_id}"

    def _cover(self, batches: int) -> list[str]:
        """The fewest folders that together hold the first ``batches`` batches."""
        folders, done, tier = [], 0, 0
        while self.fan_in ** (tier + 1) <= batches:
            tier += 1
        for t in range(tier, -1, -1):
            while done + self.fan_in**t <= batches:
                done += self.fan_in**t
                folders.append(self._folder(t, done - 1))
        return folders

    def read(self) -> DataFrame | None:
        """The current table, or None before the first batch."""
        return self.as_of(None)

    def as_of(self, batch_id: int | None) -> DataFrame | None:
        """The table as it stood after micro-batch ``batch_id`` (the latest when None)."""
        last = newest(self.spark, f"{self.path}/tier=0", "batch")
        if last is None:
            return None
        upto = last if batch_id is None else min(batch_id, last)
        return self.merge(self.spark.read.parquet(*self._cover(upto + 1)))

    def merge_batch(self, records: DataFrame, batch_id: int) -> None:
        """Write the batch's reduced records, then merge each tier that the batch fills."""
        self.merge(records).write.mode("overwrite").parquet(self._folder(0, batch_id))
        tier, size = 0, 1
        while (batch_id + 1) % (size * self.fan_in) == 0:
            full = [self._folder(tier, batch_id - i * size) for i in range(self.fan_in)]
            tier, size = tier + 1, size * self.fan_in
            self.merge(self.spark.read.parquet(*full)).write.mode("overwrite").parquet(self._folder(tier, batch_id))


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Run ``process`` over every batch available now, with progress saved in ``checkpoint``."""
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()
