"""Streaming file source for deliveries, with shared helpers to start and replay jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderlake import schemas
from tenderlake.operators.snapshot import temporary_snapshots
from tenderlake.session import new_scratch_path
from tenderlake.sources.folder import Folder
from tenderlake.sources.warehouse import Warehouse

# Identifies a micro-batch. A table can record it in commit metadata to detect retries.
BatchMarker = Mapping[str, str]


def read_inbox(
    spark: SparkSession, path: str, max_file_age_days: int = 90
) -> DataFrame:
    """Read the messages in an inbox directory as a streaming DataFrame.

    A delivery is a subdirectory with any number of Parquet files. The producer stages it elsewhere
    and moves it in, in ascending ``lote`` order, so each micro-batch contains complete deliveries.

    Spark tracks file names for the last ``max_file_age_days`` in memory and treats older files,
    relative to the newest one, as already processed. Copy an old delivery instead of moving it
    so that its files get a new modification time.
    """
    reader = spark.readStream.schema(schemas.DELIVERY)
    return reader.options(
        recursiveFileLookup=True, maxFileAge=f"{max_file_age_days}d"
    ).parquet(path)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: Callable[[DataFrame, BatchMarker], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch. The last batch may be retried after a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_snapshots():
            batch_handler(batch_df, {job_name: f"{query_id}/{batch_id}"})

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.checkpoint(job_name))


def replay(
    deliveries_df: DataFrame, job: Callable[[DataFrame], StreamingQuery], waves: int = 2
) -> None:
    """Replay archived deliveries through a streaming job, e.g. for a backfill.

    Deliveries are moved into a new inbox in ``waves`` groups. The job processes all available
    data after each group and resumes from its checkpoint for the next.
    """
    spark = deliveries_df.sparkSession
    outbox, inbox = (
        Folder(spark, new_scratch_path(spark, name)) for name in ("outbox", "inbox")
    )
    output_df = deliveries_df.withColumn("delivery", F.col("lote"))
    output_df.write.partitionBy("delivery").parquet(outbox.path)
    inbox.create()

    partitions = sorted(outbox.names(), key=lambda name: int(name.partition("=")[2]))
    for wave in range(waves):
        for name in partitions[
            wave * len(partitions) // waves : (wave + 1) * len(partitions) // waves
        ]:
            outbox.move(name, inbox, name.replace("=", "-"))
        job(read_inbox(spark, inbox.path)).awaitTermination()
