"""Incremental file ingestion into a bronze table."""

from tillhouse.sources.inbox import Inbox
from tillhouse.sources.landing import CsvFolder, ColumnLayout
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.triggers import for_each_batch

Source = CsvFolder | Inbox


def ingest_new_files(
    source: Source, layout: ColumnLayout, bronze: StoredTable, checkpoint: str
) -> None:
    """Append the rows of all files not yet recorded in the checkpoint. The table is created even if there are none."""
    for_each_batch(
        source.stream(bronze.spark),
        checkpoint,
        bronze,
        lambda batch, version: bronze.append(source.rows(batch, layout), version),
    )
