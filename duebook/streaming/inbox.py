"""Helpers for streaming from a landing zone and replaying archived extracts through it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.jobs.log import JobRun
from duebook.session import run_concurrently
from duebook.sources.extracts import Extracts, filter_by_extract_date
from duebook.sources.files import Location
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.scratch import short_lived_scratch
from duebook.sources.store import StagedWrite, Table, TableStore


def read_stream(inbox: Extracts, table_name: str) -> DataFrame:
    """Stream a table's extracts. Each lands atomically, so micro-batches hold complete extracts."""
    path = inbox.path(table_name)
    if Location(inbox.spark, path).is_file():
        # The file source cannot watch a single file, so use a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return inbox.spark.readStream.schema(
        SOURCE_TABLES[table_name].extract_schema
    ).parquet(path)


def write_stream(
    df: DataFrame,
    store: TableStore,
    table: Table,
    stage_batch: Callable[[DataFrame], StagedWrite],
    every: str | None = None,
) -> StreamingQuery:
    """Commit the result of ``stage_batch`` for each micro-batch, checkpointing in the store.

    The query stops once it has caught up, unless ``every`` sets a trigger interval such as
    "10 minutes". The last batch is retried after a failure, so ``stage_batch`` must be idempotent.
    """
    run = JobRun(store, f"stream_{table.name}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with run.step(f"batch {batch_id}") as step, short_lived_scratch(store.spark):
            step.commit(stage_batch(batch_df))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root.path}/streams/{table.name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def replay(
    archive: Extracts,
    inbox: Extracts,
    table_name: str,
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a table's archived extracts in date order, in up to ``num_batches`` batches.

    ``start_query`` is called after each batch lands, so the stream resumes from its checkpoint.
    """
    raw_df = archive.read(table_name)
    # Replay an empty archive as one empty extract, so that the target table is still created.
    dates = archive.dates(table_name) or [date.max]
    for i in range(num_batches):
        batch_dates = dates[
            i * len(dates) // num_batches : (i + 1) * len(dates) // num_batches
        ]
        if batch_dates:
            tasks = [
                partial(
                    inbox.land, table_name, day, filter_by_extract_date(raw_df, day)
                )
                for day in batch_dates
            ]
            run_concurrently(archive.spark, tasks)
            start_query().awaitTermination()
