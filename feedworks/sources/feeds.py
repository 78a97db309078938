"""Reading raw feeds and checking their headers.

A feed is a delivery of text columns bound by header name. Deliveries may be
CSV files, with the publishers' headers or plain ones, or Parquet snapshots of the
same all-text columns. Either way every column is a nullable STRING and
nothing is typed on read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Raw headers each cleaner reads, per feed.
FLIGHT_HEADERS = (
    "fecha",
    "hora_utc",
    "clase_de_vuelo",
    "clasificacion_vuelo",
    "tipo_de_movimiento",
    "aeropuerto",
    "origen_destino",
    "aerolinea_nombre",
    "aeronave",
    "pasajeros",
)
AIRPORT_HEADERS = (
    "local",
    "oaci",
    "iata",
    "tipo",
    "denominacion",
    "coordenadas",
    "latitud",
    "longitud",
    "elev",
    "uom_elev",
    "ref",
    "distancia_ref",
    "direccion_ref",
    "condicion",
    "control",
    "region",
    "uso",
    "trafico",
    "sna",
    "concesionado",
    "provincia",
)
RENTAL_HEADERS = (
    "fuel_type",
    "rating",
    "renter_trips_taken",
    "review_count",
    "location_city",
    "location_country",
    "location_state",
    "owner_id",
    "rate_daily",
    "vehicle_make",
    "vehicle_model",
    "vehicle_year",
)
STATE_HEADERS = ("official_name_state", "iso_3166_3_area_code", "usps_state_abbreviation")

# Headers as the publishers write them, and the plain names used here. Dots are part of a name.
PUBLISHED_HEADERS: Mapping[str, str] = {
    "Fecha": "fecha",
    "Hora UTC": "hora_utc",
    "Clase de Vuelo (todos los vuelos)": "clase_de_vuelo",
    "Clasificación Vuelo": "clasificacion_vuelo",
    "Tipo de Movimiento": "tipo_de_movimiento",
    "Aeropuerto": "aeropuerto",
    "Origen / Destino": "origen_destino",
    "Aerolinea Nombre": "aerolinea_nombre",
    "Aeronave": "aeronave",
    "Pasajeros": "pasajeros",
    "fuelType": "fuel_type",
    "renterTripsTaken": "renter_trips_taken",
    "reviewCount": "review_count",
    "location.city": "location_city",
    "location.country": "location_country",
    "location.latitude": "location_latitude",
    "location.longitude": "location_longitude",
    "location.state": "location_state",
    "owner.id": "owner_id",
    "rate.daily": "rate_daily",
    "vehicle.make": "vehicle_make",
    "vehicle.model": "vehicle_model",
    "vehicle.type": "vehicle_type",
    "vehicle.year": "vehicle_year",
    "Official Name State": "official_name_state",
    "Iso 3166-3 Area Code": "iso_3166_3_area_code",
    "United States Postal Service state abbreviation": "usps_state_abbreviation",
}

REQUIRED_HEADERS: Mapping[str, Sequence[str]] = {
    "flights_2021": FLIGHT_HEADERS,
    "flights_2022": FLIGHT_HEADERS,
    "airports": AIRPORT_HEADERS,
    "rental_listings": RENTAL_HEADERS,
    "us_states": STATE_HEADERS,
}


class MissingHeaders(ValueError):
    """A feed lacks headers that its cleaner needs."""


def read_feed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read one delivery as all-text columns bound by header name.

    CSV keeps Spark's defaults (header row, no schema inference, empty fields
    as NULL); `sep` and other options pass through. Paths are resolved now, so
    a missing delivery raises before any later step writes anything. Published headers
    become plain names.
    """
    if fmt == "csv":
        reader = spark.read.option("header", "true").option("sep", sep)
        for key, value in options.items():
            reader = reader.option(key, value)
        df = reader.csv(path)
    else:
        df = spark.read.options(**options).format(fmt).load(path)
    return df.select(
        *[F.col(f"`{c}`").cast("string").alias(PUBLISHED_HEADERS.get(c, c)) for c in df.columns]
    )


def sample_feed(spark: SparkSession, path: str, fraction: float, seed: int) -> DataFrame:
    """Repeatable random sample of a Parquet delivery: each row is kept with `fraction`.

    A row is chosen by its file's name and its place in the file, so the same files give the
    same sample however Spark splits them.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return spark.read.parquet(path).where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))


class FeedSet:
    """The five deliveries of one refresh, read from a folder of Parquet files.

    Each feed lives at `<folder>/<feed>.parquet`. Reading is lazy per feed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.parquet"

    def read(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.path(feed))

    @property
    def flights_2021(self) -> DataFrame:
        return self.read("flights_2021")

    @property
    def flights_2022(self) -> DataFrame:
        return self.read("flights_2022")

    @property
    def airports(self) -> DataFrame:
        return self.read("airports")

    @property
    def rental_listings(self) -> DataFrame:
        return self.read("rental_listings")

    @property
    def us_states(self) -> DataFrame:
        return self.read("us_states")


def missing_headers(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required headers absent from `df`, compared exactly (case matters)."""
    have = set(df.columns)
    return [h for h in required if h not in have]


def require_headers(df: DataFrame, required: Sequence[str], feed: str = "feed") -> DataFrame:
    """Return `df` unchanged, or raise before any load if a header is missing."""
    missing = missing_headers(df, required)
    if missing:
        raise MissingHeaders(f"{feed} lacks required headers: {', '.join(missing)}")
    return df


def header_report(spark: SparkSession, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed and required header: whether the delivery carries it.

    Only schemas are inspected; no data is read.
    """
    rows = []
    for feed, df in feeds.items():
        have = set(df.columns)
        rows.extend((feed, h, h in have) for h in REQUIRED_HEADERS[feed])
    schema = StructType(
        [
            StructField("feed", StringType(), False),
            StructField("header", StringType(), False),
            StructField("present", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
