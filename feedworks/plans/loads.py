"""Warehouse loads: landing raw snapshots, full reloads, appends, merges and exports.

Every load resolves and header-checks all of its inputs before it writes
anything, then writes through `feedworks.sinks.warehouse`, which checks the
output schema and leaves the old rows in place until all new ones are written. All
loads are idempotent: rerunning one on the same deliveries gives the same
tables, so a stopped run is completed by simply starting it again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.plans.cleaning import (
    CLEAN_AIRPORTS_SQL,
    CLEAN_FLIGHTS_2021_SQL,
    CLEAN_FLIGHTS_2022_SQL,
    CLEAN_FLIGHTS_SQL,
    RENTAL_ANALYTICS_SQL,
    clean_airports,
    clean_flights,
    clean_rentals,
    clean_states,
    rental_analytics,
)
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import REQUIRED_HEADERS, read_feed, require_headers

LANDING_DB = "landing_db"


def landing_table(feed: str) -> str:
    """Catalog view that shows the latest raw snapshot of a feed."""
    return f"{LANDING_DB}.{feed}"


def resolve_feeds(spark: SparkSession, sources: Mapping[str, str], fmt: str = "parquet",
                  sep: str = ",", **options: str) -> dict[str, DataFrame]:
    """Read every delivery's schema (and check its headers) before any write.

    A missing or unreadable delivery raises here, so nothing downstream runs.
    """
    feeds = {feed: read_feed(spark, path, fmt=fmt, sep=sep, **options) for feed, path in sources.items()}
    for feed, df in feeds.items():
        if feed in REQUIRED_HEADERS:
            require_headers(df, REQUIRED_HEADERS[feed], feed)
    return feeds


def land_snapshots(feeds: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write each resolved delivery as the raw all-text snapshot of its feed.

    Every row and column is kept as delivered. All deliveries are written before the
    first snapshot is replaced, so an unreadable one leaves all old snapshots.
    """
    tables = {feed: landing_table(feed) for feed in feeds}
    folders = {feed: wh.write_rows(df, tables[feed]) for feed, df in feeds.items()}
    for feed, df in feeds.items():
        wh.publish(df, tables[feed], folders[feed])
    return tables


def snapshot_sizes(spark: SparkSession, tables: Mapping[str, str],
                   labels: Mapping[str, str] | None = None) -> DataFrame:
    """(feed, rows, columns) of each landed snapshot."""
    parts = []
    for feed, table in tables.items():
        snap = spark.table(table)
        parts.append(
            snap.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit((labels or {}).get(feed, feed)).alias("feed"),
                "rows",
                F.lit(len(snap.columns)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_flights(raw_2021: DataFrame, raw_2022: DataFrame,
                 table: str = wh.FLIGHTS_TABLE) -> DataFrame:
    """Clean each period by header name, append them and fully reload the flights table."""
    clean = clean_flights(raw_2021).unionByName(clean_flights(raw_2022))
    return wh.refresh_table(clean, table)


def load_airports(raw: DataFrame, table: str = wh.AIRPORTS_TABLE) -> DataFrame:
    """Clean the aerodrome directory and fully reload the airport details table."""
    return wh.refresh_table(clean_airports(raw), table)


def load_rental_analytics(raw_rentals: DataFrame, raw_states: DataFrame,
                          table: str = wh.RENTAL_ANALYTICS_TABLE) -> DataFrame:
    """Build the rental analytics rows and fully reload the analytics table."""
    return wh.refresh_table(rental_analytics(raw_rentals, raw_states), table)


def load_flight_tables(feeds: Mapping[str, DataFrame]) -> None:
    """Reload both flight tables from resolved feeds, or neither if any row can't be written."""
    rows = {
        wh.AIRPORTS_TABLE: clean_airports(feeds["airports"]),
        wh.FLIGHTS_TABLE: clean_flights(feeds["flights_2021"]).unionByName(clean_flights(feeds["flights_2022"])),
    }
    folders = {table: wh.write_rows(df, table) for table, df in rows.items()}
    for table, df in rows.items():
        wh.point_at(df, table, folders[table])


def empty_tables(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Remove all rows of the tables: (table_name, rows_before, rows_after, columns)."""
    before = {t: spark.table(t).count() for t in tables}
    for table in tables:
        wh.truncate(spark, table)
    rows = [(t, before[t], spark.table(t).count(), len(spark.table(t).columns)) for t in tables]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, columns int"
    )


def table_row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, rows) for each table."""
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_flights(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Weekly flights refresh: land the two periods and the directory, then reload.

    `sources` maps 'flights_2021', 'flights_2022' and 'airports' to delivery
    paths. All three are resolved before anything is written; both tables are
    reloaded from the landed snapshots.
    Rerunning after a stop completes the refresh with the same result.
    """
    feeds = resolve_feeds(spark, sources)
    tables = land_snapshots(feeds)
    load_flight_tables({feed: spark.table(table) for feed, table in tables.items()})
    return table_row_counts(spark, [wh.AIRPORTS_TABLE, wh.FLIGHTS_TABLE])


def refresh_rentals(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Weekly rentals refresh: land listings and states, then reload the analytics table.

    A load failure raises to the caller, so a scheduler sees the job fail.
    """
    feeds = resolve_feeds(spark, sources)
    tables = land_snapshots(feeds)
    load_rental_analytics(spark.table(tables["rental_listings"]), spark.table(tables["us_states"]))
    return table_row_counts(spark, [wh.RENTAL_ANALYTICS_TABLE])


def create_warehouse_tables(spark: SparkSession, loads: Mapping[str, DataFrame]) -> DataFrame:
    """First run: create missing databases and tables from the given rows.

    Existing tables are left untouched. Returns one row per table column with
    its 1-based position and upper-case type name.
    """
    for table, rows in loads.items():
        wh.create_table(rows, table)
    out = None
    for table in loads:
        cols = wh.table_columns(spark, table)
        out = cols if out is None else out.unionByName(cols)
    return out


def save_rental_intermediates(raw_rentals: DataFrame, raw_states: DataFrame,
                              rentals_table: str = wh.RENTALS_INTERMEDIATE_TABLE,
                              states_table: str = wh.STATES_INTERMEDIATE_TABLE) -> DataFrame:
    """Save clean rentals and the clean state lookup as their own tables; return the rentals."""
    wh.refresh_table(clean_states(raw_states), states_table)
    return wh.refresh_table(clean_rentals(raw_rentals), rentals_table)


def append_period(clean_period: DataFrame, table: str) -> DataFrame:
    """Append a cleaned period to an existing flights table; nothing is replaced."""
    wh.append_rows(clean_period, table)
    return clean_period.sparkSession.table(table)


def merge_period(clean_period: DataFrame, table: str, period: str) -> DataFrame:
    """Upsert one period's delivery: its rows replace exactly that period's rows."""
    return wh.merge_partition(clean_period, table, "period", period)


def export_by_month(clean: DataFrame, table: str) -> DataFrame:
    """Write clean flights to a table folder partitioned by year and month of fecha.

    Undated rows land in the partition with NULL year and month. Rows are
    range-partitioned by month first, so the number of files stays near the
    number of tasks. A rerun replaces all that was exported. Returns (year, month, rows) per partition,
    read back from what was written.
    """
    dated = clean.withColumn("year", F.year("fecha")).withColumn("month", F.month("fecha"))
    # Range-partition on (year, month, row hash): each task then writes into one or two
    # month folders instead of one file per month it happens to hold, and the hash
    # splits a month holding many rows across several tasks.
    spread = F.xxhash64(*[F.col(c) for c in clean.columns])
    dated = dated.repartitionByRange("year", "month", spread)
    written = wh.replace_table(dated, table, partition_by=["year", "month"])
    return written.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# What the loads leave behind, in DuckDB SQL over views named after the feeds.

LAND_AIRPORT_FEED_SQL = "SELECT * FROM airports"
LAND_FLIGHT_FEEDS_SQL = """SELECT '2021' AS feed, CAST(count(*) AS BIGINT) AS rows, 10 AS columns
FROM flights_2021
UNION ALL SELECT '2022', CAST(count(*) AS BIGINT), 11 FROM flights_2022"""
LAND_RENTAL_FEEDS_SQL = """SELECT 'rental_listings' AS feed, CAST(count(*) AS BIGINT) AS rows,
  15 AS columns FROM rental_listings
UNION ALL SELECT 'us_states', CAST(count(*) AS BIGINT), 8 FROM us_states"""
REFRESH_FLIGHTS_WEEKLY_SQL = f"""SELECT 'flights_db.aeropuerto_detalles_tabla' AS table_name,
  CAST(count(*) AS BIGINT) AS rows FROM ({CLEAN_AIRPORTS_SQL})
UNION ALL SELECT 'flights_db.aeropuerto_tabla', CAST(count(*) AS BIGINT) FROM ({CLEAN_FLIGHTS_SQL})"""
REFRESH_RENTALS_WEEKLY_SQL = f"""SELECT 'car_rental_db.car_rental_analytics' AS table_name,
  CAST(count(*) AS BIGINT) AS rows FROM ({RENTAL_ANALYTICS_SQL})"""
MERGE_FLIGHT_PERIOD_SQL = f"""SELECT *, '2021' AS period FROM ({CLEAN_FLIGHTS_2021_SQL})
UNION ALL SELECT *, '2022' AS period FROM ({CLEAN_FLIGHTS_2022_SQL})"""
EXPORT_FLIGHTS_BY_MONTH_SQL = f"""SELECT CAST(year(fecha) AS INTEGER) AS year,
  CAST(month(fecha) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows
FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY 1, 2"""
