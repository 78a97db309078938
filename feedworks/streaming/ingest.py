"""Structured Streaming jobs over feed files arriving in a folder.

Files are picked up as they land in an incoming folder (Parquet files of raw
all-text feed rows, read by column name). Progress lives in a checkpoint
folder: a stopped query restarted with the same checkpoint resumes after the
last committed batch.

Every batch becomes a partition of a catalog table. A batch that runs again after a
stop replaces its partition, so no file is lost or counted twice. Before anything is
written, the headers of each file are checked; one that lacks a header stops the stream with the
file's name, and once the file is mended, a restart takes it up again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from feedworks.plans.cleaning import clean_flights, rental_analytics
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import FLIGHT_HEADERS, RENTAL_HEADERS, require_headers

FLIGHT_STREAM_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in (*FLIGHT_HEADERS, "calidad_del_dato")]
)
RENTAL_STREAM_SCHEMA = StructType(
    [
        StructField(c, StringType(), True)
        for c in (
            *RENTAL_HEADERS,
            "location_latitude",
            "location_longitude",
            "vehicle_type",
        )
    ]
)


#: Names the batch that brought a row.
BATCH = "batch"


def _source(spark: SparkSession, incoming: str, schema: StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(incoming).select("*", F.col("_metadata.file_path").alias("_file"))


def _run(writer, available_now: bool, max_batches: int | None) -> StreamingQuery:
    if available_now and not max_batches:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    if max_batches:
        while query.isActive:
            progress, status = query.lastProgress, query.status
            if progress is not None and (
                progress["batchId"] + 1 >= max_batches
                or not (status["isDataAvailable"] or status["isTriggerActive"])
            ):
                break
            query.awaitTermination(0.5)
        query.stop()
    return query


def check_files(arrived: DataFrame, required: Sequence[str]) -> None:
    """Raise `MissingHeaders` for a file in the column `_file` that lacks a required header.

    With a fixed schema Spark would read a missing column as NULL and the file's rows
    would silently fail every filter. Only the files' footers are read.
    """
    spark = arrived.sparkSession
    for (file,) in arrived.select("_file").distinct().collect():
        require_headers(spark.read.parquet(file), required, file)


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Partition of a stream's batch; streams with other checkpoints have other names."""
    return f"{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def each_batch(
    spark: SparkSession, incoming: str, checkpoint: str, schema: StructType, required: Sequence[str],
    handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None, max_batches: int | None = None,
) -> StreamingQuery:
    """Check the files of each batch, then pass its raw rows and number to `handle`.

    Runs until the files present at start are processed (`availableNow`), or
    stops after `max_batches` batches (or earlier, once no file is left).
    Returns the finished query. `handle` must give the same result if a batch comes again.
    """
    def checked(batch: DataFrame, batch_id: int) -> None:
        check_files(batch, required)
        handle(batch.drop("_file"), batch_id)

    source = _source(spark, incoming, schema, max_files_per_trigger)
    return _run(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(checked), True, max_batches)


def ingest_flight_files(
    spark: SparkSession,
    incoming: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Clean every arriving flight-period file and append its rows to `table`; see `each_batch`."""
    def append(raw: DataFrame, batch_id: int) -> None:
        wh.merge_partition(clean_flights(raw), table, BATCH, batch_name(checkpoint, batch_id))

    return each_batch(spark, incoming, checkpoint, FLIGHT_STREAM_SCHEMA, FLIGHT_HEADERS, append,
                      max_files_per_trigger, max_batches)


def ingest_rental_files(
    spark: SparkSession,
    incoming: str,
    raw_states: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Clean arriving listing files, add state names from the lookup, append to `table`; see `each_batch`."""
    def append(raw: DataFrame, batch_id: int) -> None:
        wh.merge_partition(rental_analytics(raw, raw_states), table, BATCH, batch_name(checkpoint, batch_id))

    return each_batch(spark, incoming, checkpoint, RENTAL_STREAM_SCHEMA, RENTAL_HEADERS, append,
                      max_files_per_trigger, max_batches)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """All rows that streams have appended to `table`."""
    return spark.table(table).drop(BATCH)


def daily_airport_counts(
    spark: SparkSession,
    incoming: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Keep (aeropuerto, day) movement and passenger counts of arriving flight files.

    Each batch adds its own counts to `table`, so late rows count whatever their delay and no earlier
    counts are rewritten. `read_daily_counts` adds them up. See `each_batch`.
    """
    def add(raw: DataFrame, batch_id: int) -> None:
        rows = clean_flights(raw).where("fecha is not null")
        counts = rows.groupBy("aeropuerto", F.col("fecha").alias("day")).agg(
            F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("passengers")
        )
        wh.merge_partition(counts, table, BATCH, batch_name(checkpoint, batch_id))

    return each_batch(spark, incoming, checkpoint, FLIGHT_STREAM_SCHEMA, FLIGHT_HEADERS, add,
                      max_files_per_trigger, max_batches)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Movements and passengers per airport and day over all batches so far."""
    return spark.table(table).groupBy("aeropuerto", "day").agg(
        F.sum("movements").alias("movements"), F.sum("passengers").alias("passengers")
    )
