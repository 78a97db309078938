"""Match take-offs with their landings while deliveries arrive.

A stream-stream join returns all landings that fit, but only the earliest counts, and it
can change while earlier movements are still to come. So movements wait in a table until no later
delivery can change their match, and each batch settles those that are old enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.plans.cleaning import clean_flights
from feedworks.plans.connections import DAY, LONGEST_FLIGHT, flight_leg_times, minute_of
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import FLIGHT_HEADERS
from feedworks.streaming.ingest import BATCH, FLIGHT_STREAM_SCHEMA, batch_name, each_batch

#: Partition for the take-offs that are still waiting when a stream is closed.
CLOSED = "closed"
_WAITING_SLOT = "slot"


def _waiting_table(table: str) -> str:
    return f"{table}_waiting"


def _waiting(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Movements that waited after a batch; None if there was no such batch."""
    if batch_id < 0 or not wh.table_exists(spark, _waiting_table(table)):
        return None
    rows = spark.table(_waiting_table(table)).where((F.col(_WAITING_SLOT) == str(batch_id % 2)) & (F.col("after") == batch_id))
    return rows.drop(_WAITING_SLOT, "after")


def match_flight_files(
    spark: SparkSession,
    incoming: str,
    table: str,
    checkpoint: str,
    latest_days: int = 7,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Append the legs of arriving flight files to `table`, as `flight_leg_times` gives them.

    A row may be up to `latest_days` older than the newest row before it. So a take-off is settled once
    the newest movement is that and LONGEST_FLIGHT later; until then it waits in a second
    table beside `table`, with the landings that may still fit. Older movements are dropped from it.
    The two last states are kept, so a batch that runs again starts from the same one.
    `close` settles what still waits at the end. See `each_batch` for files and restarts.
    """
    def match(raw: DataFrame, batch_id: int) -> None:
        rows = clean_flights(raw)
        earlier = _waiting(spark, table, batch_id - 1)
        if earlier is not None:
            rows = rows.unionByName(earlier)
        # Kept before the filter; below it, dates would be parsed once for the filter and once for the rows.
        kept = rows.persist()
        at = minute_of(F.col("fecha"), F.col("horaUTC"))
        rows = kept.where(at.isNotNull() & F.col("origen_destino").isNotNull())
        newest = rows.select(F.max(at)).first()[0] or 0
        open_from = newest - latest_days * DAY - LONGEST_FLIGHT
        settled = flight_leg_times(rows).where(at <= open_from)
        wh.merge_partition(settled, table, BATCH, batch_name(checkpoint, batch_id))
        waiting = rows.where(at > open_from).withColumn("after", F.lit(batch_id).cast("bigint"))
        wh.merge_partition(waiting, _waiting_table(table), _WAITING_SLOT, str(batch_id % 2))
        kept.unpersist()

    return each_batch(spark, incoming, checkpoint, FLIGHT_STREAM_SCHEMA, FLIGHT_HEADERS, match,
                      max_files_per_trigger, max_batches)


def close(spark: SparkSession, table: str) -> DataFrame:
    """Settle the take-offs that still wait after the last delivery and return all legs.

    Closing again changes nothing. If more files are matched later, close again: only then are
    the legs complete and free of repeats.
    """
    last = spark.table(_waiting_table(table)).select(F.max("after")).first()[0]
    waiting = _waiting(spark, table, -1 if last is None else last)
    if waiting is not None:
        wh.merge_partition(flight_leg_times(waiting), table, BATCH, CLOSED)
    return spark.table(table).drop(BATCH)
