"""Helpers for streaming from folders of Parquet files and replaying a table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plinth import storage, tables
from plinth.functions.names import format_output_name
from plinth.session import prepare_session, settings, stored, stored_with, task_count
from plinth.sources.geoparquet import PLAIN_ENCODING, read_dataset, write_dataset
from plinth.sources.outputs import publish_table

_DAY_PARTITION = "day={day}"


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the predefined schema of ``table``."""
    reader = prepare_session(spark).readStream.schema(tables.SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival: str,
    folder: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a table as a stream of micro-batches, for backfills.

    The rows are range-partitioned by arrival time into files in ``folder``.
    """
    files_per_batch = task_count(spark)
    storage.recover(folder)
    if not storage.exists(folder):
        df = tables.load(spark, data_dir, table)
        publish_table(
            df.repartitionByRange(n_batches * files_per_batch, arrival, df.columns[0]),
            folder,
        )
    n_files = sum(
        name.endswith(".parquet") for name in storage.list_child_names(folder)
    )
    return read_file_stream(spark, folder, table, max(1, -(-n_files // n_batches)))


def start(
    stream: DataFrame,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, process all available data and stop."""
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with settings(spark, {"spark.sql.shuffle.partitions": task_count(spark)}):
        return (
            stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def deduplicate_events(
    events: DataFrame, seen_ids_path: str, batch_id: int
) -> DataFrame:
    """Deduplicate events within a micro-batch and against all earlier batches, however late they arrive.

    Processed IDs are stored at ``seen_ids_path``, partitioned by the date of ``event_time``, which is the same
    for all duplicates of an event. The query therefore needs no state store, and each batch reads only the
    partitions for its own dates. A replayed batch returns the same events.
    """
    unique_events = events.dropDuplicates(["event_id"]).withColumn(
        "day", F.to_date("event_time")
    )
    unique_events, metrics = stored_with(
        unique_events, days=F.collect_set(format_output_name(_DAY_PARTITION))
    )
    storage.recover(seen_ids_path)
    seen_ids = read_dataset(
        events.sparkSession,
        [f"{seen_ids_path}/{day}" for day in metrics["days"]],
        "event_id bigint, batch bigint",
    )
    new_events = stored(
        unique_events.join(
            seen_ids.filter(F.col("batch") < batch_id), "event_id", "left_anti"
        )
    )
    new_ids = new_events.select(
        "day", "event_id", F.lit(batch_id).cast("long").alias("batch")
    )
    write_dataset(
        new_ids,
        seen_ids_path,
        _DAY_PARTITION + "/batch={batch}",
        encoding=PLAIN_ENCODING,
    )
    return new_events.drop("day")
