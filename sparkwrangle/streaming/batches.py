"""Shared streaming helpers: the file source, deduplication and the ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.sources.tables import SCHEMAS

FILES_PER_BATCH = 1_000
_NUM_SALT_BUCKETS = 256


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing folder with the input table's declared schema, reading each file once."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first arrives.

    A single ``dropDuplicates`` would shuffle all duplicates of a row to one task, so a salted pass runs first to limit
    skew. Spark versions the state of both passes by batch ID, so a replayed batch produces the same rows.
    """
    return (
        stream_df.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .dropDuplicates()
        .drop("_salt")
        .dropDuplicates()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None,
    *,
    cache: bool = True,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its ID.

    ``cache`` persists each batch so that it can be read several times. If ``every`` is a trigger interval such as
    ``5 minutes``, the query runs until stopped. Otherwise it processes all available data and terminates, which suits
    scheduled runs.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out_dir}/progress"
    )
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.foreachBatch(
        write_cached_batch if cache else write_batch
    ).start()
