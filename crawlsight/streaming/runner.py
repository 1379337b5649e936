"""Runner for streaming queries that store their checkpoint in the output directory."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crawlsight.sources.filesystem import Folder
from crawlsight.sources.stored_table import Batch

_CHECKPOINT = "_checkpoint"
_CHECKPOINT_ID_FILE = "_checkpoint_id"


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    handler: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch)`` with the new or updated rows of each micro-batch.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Without one, it
    processes the available data and terminates. A restart can replay the last batch with the same
    rows and batch ID, so ``handler`` must be idempotent.

    Batch IDs are only meaningful within one checkpoint. The checkpoint ID is therefore stored with
    the output, and a ``ValueError`` is raised if that checkpoint has been lost or replaced.
    """
    output = Folder(stream_df.sparkSession, str(output_dir))
    if output.holds(_CHECKPOINT_ID_FILE) and output.read_text(
        _CHECKPOINT_ID_FILE
    ) != _checkpoint_id(output):
        raise ValueError(
            f"{output_dir} was fed under another checkpoint; restore it or use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not output.holds(_CHECKPOINT_ID_FILE):
            output.publish_text(_CHECKPOINT_ID_FILE, _checkpoint_id(output))
        handler(batch_df, Batch("stream", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/{_CHECKPOINT}")
        .trigger(**trigger)
        .start()
    )


def _checkpoint_id(output: Folder) -> str | None:
    metadata_path = f"{_CHECKPOINT}/metadata"
    return (
        json.loads(output.read_text(metadata_path))["id"]
        if output.holds(metadata_path)
        else None
    )
