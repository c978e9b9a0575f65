"""Streaming file sources and exactly-once sinks for the lake."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.schemas import EXPORT_SCHEMAS, LINE_NO
from cartlake.sources import files
from cartlake.sources.lake import Lake, MissingTableError

# Keyword arguments for ``DataStreamWriter.trigger``, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

STREAM_SCHEMAS = {
    "orders": {LINE_NO: "bigint", **EXPORT_SCHEMAS["orders"]},
    "order_updates": {
        LINE_NO: "bigint",
        "exported_at": "timestamp_ntz",
        **EXPORT_SCHEMAS["orders"],
    },
    "order_items": {LINE_NO: "bigint", **EXPORT_SCHEMAS["order_items"]},
    "payments": EXPORT_SCHEMAS["payments"],
    "reviews": EXPORT_SCHEMAS["reviews"],
}

BATCH_ID_COLUMN = "_batch"

_BATCH_MARKER_PREFIX = "_HOLDS_BATCH_"


def read_raw_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's raw rows from the Parquet files arriving in a directory."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in STREAM_SCHEMAS[table].items()
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch that contains it. Use with ``start_foreach_batch``.

    Streaming ``distinct`` shuffles every duplicate of a row to the same task, whereas an aggregation combines
    duplicates before the shuffle. A row counts as new while it has appeared in only one batch.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.where("_is_new").drop("_is_new")


def _checkpointed_writer(
    rows: DataFrame, lake: Lake, layer: str, table: str, trigger: Trigger
) -> DataStreamWriter:
    return rows.writeStream.option(
        "checkpointLocation", lake.path("_progress", f"{layer}/{table}")
    ).trigger(**trigger)


def start_append_stream(
    rows: DataFrame, lake: Lake, layer: str, table: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink exposes only committed batches to readers."""
    return (
        _checkpointed_writer(rows, lake, layer, table, trigger)
        .format("parquet")
        .start(lake.path(layer, table))
    )


def start_foreach_batch(
    stream: DataFrame,
    lake: Lake,
    layer: str,
    table: str,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's updated rows and ID. A restart may replay the last batch."""

    def persist_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only once it is fully consumed. A join may skip the read or repeat it.
        batch_df.persist().count()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return (
        _checkpointed_writer(stream, lake, layer, table, trigger)
        .outputMode("update")
        .foreachBatch(persist_and_write)
        .start()
    )


@dataclass(frozen=True)
class _BatchSlots:
    """Reusable Parquet directories, each holding a single batch or the batches compacted up to a batch ID.

    A commit marker records that batch ID. It is written last, so readers see only complete directories.
    """

    spark: SparkSession
    path: str
    kind: str

    def write(self, rows: DataFrame, slot: int, batch_id: int) -> None:
        slot_dir = f"{self.path}/{self.kind}={slot}"
        files.overwrite_writer(rows).parquet(slot_dir)
        files.touch(self.spark, f"{slot_dir}/{_BATCH_MARKER_PREFIX}{batch_id}")

    def finished(self) -> dict[int, str]:
        """Map each committed batch ID to its directory."""
        markers = files.glob_paths(
            self.spark, self.path, f"{self.kind}=*/{_BATCH_MARKER_PREFIX}*"
        )
        return {
            int(batch_id): slot_dir
            for slot_dir, _, batch_id in (
                marker.rpartition(f"/{_BATCH_MARKER_PREFIX}") for marker in markers
            )
        }


@dataclass(frozen=True)
class BatchTable:
    """An append-only streaming table with idempotent writes: a batch replayed after a restart is stored only once.

    Each batch is written to its own directory, and every ``compact_every`` batches are compacted into one. Their
    directories are reused round-robin, after a delay that lets active readers finish, so stale files don't accumulate.
    """

    lake: Lake
    layer: str
    table: str
    compact_every: int = field(default=32, kw_only=True)

    def holds(self, batch_id: int) -> bool:
        return batch_id in self._slots("changes").finished()

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, first compacting earlier batches if compaction is due."""
        generation, offset = divmod(batch_id, self.compact_every)
        if (
            generation
            and not offset
            and batch_id - 1 not in self._slots("through").finished()
        ):
            self._compact(generation, batch_id - 1)
        if not self.holds(batch_id):
            self._slots("changes").write(
                rows, batch_id % (2 * self.compact_every), batch_id
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        compacted = self._slots("through").finished()
        return self._read([*compacted.values(), *self._changes_after(compacted)])

    def _compact(self, generation: int, last_batch_id: int) -> None:
        compacted_slots = self._slots("through")
        compacted_slots.write(
            self._read(self._changes_after(compacted_slots.finished())).hint(
                "rebalance"
            ),
            generation,
            last_batch_id,
        )

    def _changes_after(self, compacted_ids: Iterable[int]) -> list[str]:
        last_compacted_id = max(compacted_ids, default=-1)
        return [
            slot_dir
            for batch_id, slot_dir in self._slots("changes").finished().items()
            if batch_id > last_compacted_id
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise MissingTableError(
                f"No batch has reached {self.lake.path(self.layer, self.table)} yet"
            )
        return self.lake.spark.read.parquet(*map(files.literal, paths))

    def _slots(self, kind: str) -> _BatchSlots:
        return _BatchSlots(
            self.lake.spark, self.lake.path(self.layer, self.table), kind
        )


@dataclass(frozen=True)
class MergeOnReadTable(BatchTable):
    """An updatable table where each batch writes only its changes, which are merged at read time.

    ``combine`` reduces any number of changes to one row per key, including ``_batch``, and must accept its own output.
    Compaction writes that output as a snapshot, alternating between two directories.
    """

    combine: Callable[[DataFrame], DataFrame]

    def maintain(self, stream: DataFrame, trigger: Trigger) -> StreamingQuery:
        """Start a query that writes the updated rows of each micro-batch of ``stream``."""
        return start_foreach_batch(
            stream, self.lake, self.layer, self.table, trigger, self.store
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        super().store(
            rows.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return self._combined().drop(BATCH_ID_COLUMN)

    def _compact(self, generation: int, last_batch_id: int) -> None:
        self._slots("through").write(self._combined(), generation % 2, last_batch_id)

    def _combined(self) -> DataFrame:
        compacted = self._slots("through").finished()
        latest_snapshot = [compacted[max(compacted)]] if compacted else []
        return self.combine(
            self._read([*latest_snapshot, *self._changes_after(compacted)])
        )
