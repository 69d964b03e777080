"""A window summary table kept current by merging micro-batches.

Each batch writes its per-window item lists as Parquet, partitioned by ``window_day``, and
the table is the merge of what the batches wrote.  Every tenth batch also writes what the
nine before it hold, every hundredth what the 99 before it hold, and so on.  So a trigger
looks up and reads at most nine folders for each digit of its batch number, however long
the job has run, and an item is written once more for each digit.

Items carry their message position, so merging drops an item seen twice, and a replayed
batch counts once (one finished attempt per batch is read).  Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import summaries as summ
from keytally.sinks.messages import committed_batches, read_batches, write_batch

GROUP = ["topic", "window_end", "key"]
ITEMS = "items array<struct<partition: int, offset: bigint, ts: string, val: bigint>>"


def batches_held(batch_id: int) -> int:
    """How many batches, itself the last, the folder of a batch holds."""
    held = 1
    while (batch_id + 1) % (10 * held) == 0:
        held *= 10
    return held


def folders_of(first: int, end: int) -> list[int]:
    """The batches whose folders together hold the batches from ``first`` to before ``end``."""
    found = []
    while end > first:
        found.append(end - 1)
        end -= batches_held(end - 1)
    return found


class SummaryStore:
    def __init__(self, spark: SparkSession, path: str, group: Sequence[str] = GROUP):
        self.spark = spark
        self.path = path.rstrip("/")
        self.group = list(group)

    def add(self, items: DataFrame, batch_id: int, expired: Column | None = None) -> None:
        """Record one batch's item lists (columns: group, ``items``).

        Batches are numbered from 0 without gaps, as a query with a checkpoint of its own does.
        Windows of earlier batches that are ``expired`` are not taken over.
        """
        earlier = self._rows(folders_of(batch_id + 1 - batches_held(batch_id), batch_id))
        if earlier is not None:
            if expired is not None:
                earlier = earlier.filter(~expired)
            items = summ.merge_items(items.unionByName(earlier.select(*items.columns)), self.group)
        write_batch(items.withColumn("window_day", F.to_date("window_end")),
                    self.path, batch_id, partition_by=["window_day"])

    def _rows(self, batches: list[int]) -> DataFrame | None:
        missing = set(batches) - committed_batches(self.spark, self.path, only=batches).keys()
        if missing:
            raise ValueError(f"{self.path} lacks batches {sorted(missing)}: a summary table belongs to one checkpoint")
        return read_batches(self.spark, self.path, only=batches)

    def items(self, only: DataFrame | None = None, before_batch: int | None = None,
              extra: DataFrame | None = None) -> DataFrame:
        """Merged item lists, optionally only for the groups in ``only``.

        ``before_batch`` reads only earlier batches, and ``extra`` adds item lists not read
        from the store (a batch's own, still in memory), so a batch merges without reading
        back what it just wrote.
        """
        if before_batch is None:
            before_batch = max(committed_batches(self.spark, self.path), default=-1) + 1
        rows = self._rows(folders_of(0, before_batch))
        if rows is None:
            rows = self.spark.createDataFrame([], f"topic string, window_end timestamp, key string, {ITEMS}")
        elif only is not None:
            # A batch spans few days; as literals they prune the folders that are read.
            days = [r[0] for r in only.select(F.to_date("window_end")).distinct().collect()]
            rows = rows.filter(F.col("window_day").isin(days))
            keys = only.select(*self.group).distinct()
            cond = [rows[c].eqNullSafe(keys[c]) for c in self.group]
            rows = rows.join(keys, on=cond, how="left_semi")
        rows = rows.select(*self.group, "items")
        if extra is not None:
            rows = rows.unionByName(extra.select(*self.group, "items"))
        return summ.merge_items(rows, self.group)

    def table(self) -> DataFrame:
        """The current summary table."""
        return summ.finish_items(self.items(), self.group)
