"""Run a stream into an output directory with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame

from freightloom.sources.folders import Folder
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import short_lived_scratch
from freightloom.streaming.feed import deduplicate_messages

# Each batch adds a part to the tables it appends to; this many parts at one level get compacted.
PARTS_PER_MERGE = 32


def run_micro_batches(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, Output], None],
    interval: str | None = None,
    appends_to: Iterable[str] = (),
) -> Output:
    """Call ``process_batch`` on each micro-batch and commit its writes.

    Without an ``interval`` such as ``"1 minute"`` the stream stops once it has caught up; the next
    call resumes from the checkpoint. The batch id is committed with the tables, so a committed
    batch that Spark replays after a restart is detected and skipped.
    """
    spark = stream.sparkSession
    folder = Folder(spark, output_dir)
    if "batch" in Output(spark, output_dir).notes and not folder.has("checkpoint"):
        raise RuntimeError(
            f"{output_dir} holds results but no checkpoint to resume from."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        output = Output(spark, output_dir)
        if "batch" in output.notes and batch_id <= output.notes["batch"]:
            return
        with short_lived_scratch(spark):
            process_batch(batch, output)
        for table_name in appends_to:
            _compact_small_parts(output, table_name)
        output.notes["batch"] = batch_id
        output.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", folder / "checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if "batch" not in Output(spark, output_dir).notes:
        # No data has arrived yet; commit an empty batch so the tables exist for readers.
        commit_batch(spark.createDataFrame([], stream.schema), -1)
    return Output(spark, output_dir)


def maintain_aggregate_table(
    messages: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    output_dir: str,
    table_name: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain a keyed aggregate table, deduplicating messages on ``feed_id``.

    Apart from its id, each message is a single-row partial aggregate, and ``combine`` merges
    these. The table is the stream's only state, and a batch rewrites only the affected key ranges.
    """

    def process_batch(batch: DataFrame, output: Output) -> None:
        partial_aggregates = deduplicate_messages(batch, output).drop("feed_id")
        KeyedTable(output, table_name, keys).accumulate(partial_aggregates, combine)

    return run_micro_batches(messages, output_dir, process_batch, interval).read(
        table_name
    )


def _compact_small_parts(output: Output, table_name: str) -> None:
    """Run tiered compaction, keeping part count and rewrites per row logarithmic in batch count."""
    part_levels = output.notes.setdefault("merges_behind", {})
    for level in count():
        parts = [
            part
            for part in output.folders(table_name)
            if part_levels.get(part, 0) == level
        ]
        if len(parts) < PARTS_PER_MERGE:
            return
        output.append(table_name, output.read(table_name, parts), instead_of=parts)
        for part in parts:
            part_levels.pop(part, None)
        *_, compacted_part = output.folders(table_name)
        part_levels[compacted_part] = level + 1
