"""Starting streaming queries and shared stream preparation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.schemas import RECORD_KEY

# Micro-batch interval of the live services.
BATCH_INTERVAL = "5 seconds"


def distinct_record_stream(records: DataFrame) -> DataFrame:
    """Topic records with copies of the same (partition_id, msg_offset) removed.

    No record is too old: a partition may lag behind the others by any time.
    The state holds only the keys seen.
    """
    return records.dropDuplicates(RECORD_KEY)


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          interval: str | None = BATCH_INTERVAL, name: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Run ``process`` on every micro-batch, with progress checkpointed.

    ``interval=None`` processes everything available now in bounded
    micro-batches and stops (back-fills, replays, tests); otherwise the query
    runs until stopped, one micro-batch per interval.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(availableNow=True) if interval is None
              else writer.trigger(processingTime=interval))
    return writer.start()


def run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
        interval: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Process what is available and wait for the end, or run on with an ``interval``."""
    query = start(stream, process, checkpoint, interval=interval, output_mode=output_mode)
    if interval is None:
        query.awaitTermination()
    return query
