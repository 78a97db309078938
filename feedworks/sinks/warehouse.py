"""Warehouse tables: create, truncate, append, full refresh and partition merge.

Tables are Parquet tables in the session catalog with a folder of their own for every
full write, below the database's location. A write goes to a fresh folder first; one
catalog operation then points the table at it. So readers see either the old or the new
rows, and a failure at any point before that leaves the old rows in place. A partition
merge does the same for a single partition. Every write checks the output's column names,
order and types against the table before touching it.

Folders that a table no longer points at are kept; removing them is left to the
warehouse's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLIGHTS_TABLE = "flights_db.aeropuerto_tabla"
AIRPORTS_TABLE = "flights_db.aeropuerto_detalles_tabla"
RENTAL_ANALYTICS_TABLE = "car_rental_db.car_rental_analytics"
RENTALS_INTERMEDIATE_TABLE = "car_rental_db.temp_car_rental_data"
STATES_INTERMEDIATE_TABLE = "car_rental_db.temp_geo_car_rental_data"


class SchemaMismatch(ValueError):
    """The rows to write do not have the table's column names, order and types."""


def _split(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the table's database if it is missing."""
    db, _ = _split(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def schema_signature(df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) pairs in column order, ignoring nullability."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def check_schema(df: DataFrame, table: str) -> None:
    """Raise `SchemaMismatch` unless `df` matches the table's names, order and types."""
    want = schema_signature(df.sparkSession.table(table))
    have = schema_signature(df)
    if want != have:
        raise SchemaMismatch(f"rows for {table} have columns {have}, the table has {want}")


def _fresh_folder(spark: SparkSession, table: str) -> str:
    """A new, unused folder for one full write of `table`."""
    db, name = _split(table)
    root = spark.catalog.getDatabase(db or spark.catalog.currentDatabase()).locationUri
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def write_rows(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write the next rows of `table` to a fresh folder; the table itself stays as it is."""
    ensure_database(df.sparkSession, table)
    folder = _fresh_folder(df.sparkSession, table)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return folder


def _define(df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Add a table with the columns of `df` to the catalog, at `folder`."""
    spark = df.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{parts} LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def point_at(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Make `table` show the rows in `folder`, written from `df`. Returns the table.

    An existing table must have the same columns and no partitions; it changes in one
    catalog operation. A missing one is created.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        _define(df, table, folder)
    else:
        check_schema(df, table)
        if any(c.isPartition for c in spark.catalog.listColumns(table)):
            raise ValueError(f"{table} is partitioned; replace its partitions instead")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    return spark.table(table)


def publish(df: DataFrame, name: str, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make the view `name` show the rows in `folder`, written from `df`. Returns the view.

    Each version is a table of its own, so columns and partitions may change. The view moves to the new
    version in one catalog operation; until then it shows the old one. Definitions of earlier
    versions go afterwards, their files stay. A plain table of that name is kept under another one.
    """
    spark = df.sparkSession
    db, short = _split(name)
    database = db or spark.catalog.currentDatabase()
    stem = f"{short}__v_"
    earlier = [t.name for t in spark.catalog.listTables(database) if t.name.startswith(stem.lower())]
    version = f"{database}.{stem}{folder.rstrip('/').rsplit('/', 1)[1]}"
    _define(df, version, folder, partition_by)
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {name} RENAME TO {database}.{short}__table_{uuid.uuid4().hex[:8]}")
    _show(spark, name, version)
    for old in earlier:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{old}")
    return spark.table(name)


def _show(spark: SparkSession, name: str, version: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")


def create_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> bool:
    """First load: create the database and a Parquet table filled with `df`.

    An existing table is left untouched, and so are files that an earlier catalog left
    under its name. Returns True when the table was made.
    """
    ensure_database(df.sparkSession, table)
    if table_exists(df.sparkSession, table):
        return False
    _define(df, table, write_rows(df, table, partition_by), partition_by)
    return True


def truncate(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the columns; a missing table raises."""
    empty = spark.table(table).limit(0)
    point_at(empty, table, write_rows(empty, table))


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to an existing table after checking names, order and types."""
    check_schema(df, table)
    df.write.insertInto(table, overwrite=False)


def refresh_table(df: DataFrame, table: str) -> DataFrame:
    """Replace all rows of `table` with `df`, so a rerun leaves the same table.

    The columns are checked before anything is written, and the table changes only
    after all rows are. A missing table is created. Returns the table.
    """
    if table_exists(df.sparkSession, table):
        check_schema(df, table)
    return point_at(df, table, write_rows(df, table))


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace rows whose columns may change between deliveries; see `publish`."""
    return publish(df, name, write_rows(df, name, partition_by), partition_by)


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"no location recorded for {table}")


def merge_partition(df: DataFrame, table: str, column: str, value: str) -> DataFrame:
    """Replace exactly the rows of one partition value; other partitions are untouched.

    `df` holds the new rows without the partition column. They are written to a
    fresh folder of their own, then the catalog repoints partition
    `column=value` to it in a single metadata operation, so readers never see
    both the old and new rows, or neither. Repeating a merge with the same rows
    leaves the same table contents. Folders of replaced partitions are left in
    place for the operator's retention policy. Returns the table.
    """
    spark = df.sparkSession
    tagged = df.withColumn(column, F.lit(value).cast("string"))
    if not table_exists(spark, table):
        create_table(tagged.limit(0), table, partition_by=[column])
    check_schema(tagged, table)
    location = table_location(spark, table).rstrip("/")
    target = f"{location}/_merges/{column}={value}/{uuid.uuid4().hex}"
    df.write.format("parquet").mode("errorifexists").save(target)
    spec = f"{column}='{value}'"
    existing = {
        r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    if f"{column}={value}" in existing:
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{target}'")
    else:
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{target}'")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of `table`: position (1-based), name and upper-case type."""
    fields = spark.table(table).schema.fields
    rows = [
        (table, i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
