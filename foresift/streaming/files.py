"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foresift.sources.files import to_ddl
from foresift.sources.tables import Table


def read_parquet_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(table.columns))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that triggers a micro-batch every ``interval`` (such as ``"1 minute"``).

    Without an interval, the query processes all available data and stops.
    Restarting with the same ``checkpoint_path`` resumes where the last run ended.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
