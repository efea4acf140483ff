"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from pricedesk.sources.scratch import materialize, scratch_scope
from pricedesk.sources.stored_table import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Attributes:
        every: The processing-time trigger interval, such as ``"5 minutes"``. If set, the query
            runs until stopped. Otherwise it processes the available data and terminates.
        files_per_batch: The maximum number of source files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    base_dir: str,
    config: TriggerConfig,
) -> None:
    """Call ``apply_batch`` with each micro-batch and its id, resuming from the checkpoint.

    On restart, Spark replays the unfinished batch with the same id. ``apply_batch`` must either be
    idempotent, or commit with that id and skip tables that have already committed it. The checkpoint
    is stored with the output table in ``base_dir``, as neither is usable without the other.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            apply_batch(batch, f"batch-{batch_id}")

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{base_dir}/checkpoint")
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def event_log(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    date_column: str = "event_ts",
) -> StoredTable:
    """Return an event table partitioned by date and sorted by event id for cheap deduplication."""
    return StoredTable(spark, path, schema, to_date(date_column), sort_by=["event_id"])


def apply_new_events(
    batch: DataFrame,
    batch_id: str,
    processed_events: StoredTable,
    target_table: StoredTable,
    update_target: Callable[[DataFrame], None],
) -> None:
    """Commit unprocessed events to ``target_table`` via ``update_target``, then mark them processed.

    ``processed_events`` is committed last. A batch replayed after a failure between the two commits
    therefore yields the same new events, and the batch id shows that the target already has them.
    """
    if processed_events.last_change_id() == batch_id:
        return
    new_events = materialize(batch.distinct())
    if processed_events.partitions():
        new_events = materialize(processed_events.unseen(new_events))
    if target_table.last_change_id() != batch_id:
        update_target(new_events)
    processed_events.append(new_events, batch_id)
