"""Helpers for running a streaming query until all available data is processed."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyshire.sources.filesystem import (
    exists,
    first_data_file,
    is_unchanged,
    read_text,
    write_text,
)
from tallyshire.sources.keyed_table import KeyedTable
from tallyshire.sources.output import Output
from tallyshire.sources.tables import table_path


def get_current_generation(
    out: Output, stream_name: str, data_dir: str, *source_tables: str
) -> Output:
    """Return the output location for a stream's current results and checkpoints.

    A file stream tracks progress by file, so it would double-count a table rewritten by a full
    refresh. To detect this, one data file per source table is recorded. If any of those files is
    deleted or modified, the stream restarts from scratch in ``rebuilds/<stream_name>/<number>``.
    The current number is stored in ``streams/<stream_name>.json``.
    """
    spark = out.spark
    state_path = out.path("streams", f"{stream_name}.json")
    saved_state = (
        json.loads(read_text(spark, state_path)) if exists(spark, state_path) else {}
    )
    source_changed = not all(
        is_unchanged(spark, file) for file in saved_state.get("files", [])
    )
    generation = saved_state.get("rebuild", 0) + source_changed
    tracked_files = (
        first_data_file(spark, table_path(data_dir, table)) for table in source_tables
    )
    if (
        state := {"rebuild": generation, "files": list(filter(None, tracked_files))}
    ) != saved_state:
        write_text(spark, state_path, json.dumps(state))
    return (
        Output(spark, out.path("rebuilds", stream_name, str(generation)))
        if generation
        else out
    )


def process_available_batches(
    stream_df: DataFrame,
    out: Output,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch not yet committed.

    Progress is checkpointed under ``stream_name``. After an interruption, the last micro-batch
    may be replayed with the same rows and batch ID.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", out.path("checkpoints", stream_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], out: Output, table_name: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into ``table_name`` and return the table."""
    table = KeyedTable(out.spark, out.path(table_name), aggregate_df.schema, keys)
    process_available_batches(aggregate_df, out, table_name, table.upsert)
    return table.read()
