"""Cleaners that turn raw feeds into the fixed, typed warehouse relations.

Each cleaner filters on raw text first and then projects into a fixed column
order, all in one `select`, so the plan is a single pushed-down scan, filter
and projection with no shuffle.

The `*_SQL` constants state the same rules in DuckDB SQL over views named
after the feeds; tests compare the Spark result with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions import (
    lower_text,
    parse_date,
    parse_time,
    scale_to_int,
    to_float,
    to_int,
    zero_if_missing,
)
from feedworks.operators.relational import (
    any_of,
    enrich,
    equals,
    excludes,
    present,
    project,
    source_col,
)
from feedworks.sources.feeds import (
    AIRPORT_HEADERS,
    FLIGHT_HEADERS,
    RENTAL_HEADERS,
    STATE_HEADERS,
    require_headers,
)

# Spellings of the domestic classification that a movement must carry exactly.
DOMESTIC_CLASSES = ("Domestico", "Doméstico")
# Rentals and states in this postal code are excluded from the analytics.
EXCLUDED_STATE = "TX"
# Only lookup rows with this ISO 3166-3 area code are US states.
STATE_COUNTRY = "USA"

FLIGHT_COLUMNS = (
    "fecha",
    "horaUTC",
    "clase_de_vuelo",
    "clasificacion_de_vuelo",
    "tipo_de_movimiento",
    "aeropuerto",
    "origen_destino",
    "aerolinea_nombre",
    "aeronave",
    "pasajeros",
)
AIRPORT_COLUMNS = (
    "aeropuerto",
    "oac",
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
RENTAL_COLUMNS = (
    "fuelType",
    "rating",
    "renterTripsTaken",
    "reviewCount",
    "city",
    "country",
    "state_code",
    "owner_id",
    "rate_daily",
    "make",
    "model",
    "year",
)
ANALYTICS_COLUMNS = (
    "fuelType",
    "rating",
    "renterTripsTaken",
    "reviewCount",
    "city",
    "state_name",
    "owner_id",
    "rate_daily",
    "make",
    "model",
    "year",
)


def is_domestic():
    """Predicate: the raw classification is exactly one of the domestic spellings."""
    return any_of("clasificacion_vuelo", DOMESTIC_CLASSES)


def flight_projection() -> dict:
    """Output column -> expression over raw flight columns."""
    return {
        "fecha": parse_date(source_col("fecha")),
        "horaUTC": parse_time(source_col("hora_utc")),
        "clase_de_vuelo": "clase_de_vuelo",
        "clasificacion_de_vuelo": "clasificacion_vuelo",
        "tipo_de_movimiento": "tipo_de_movimiento",
        "aeropuerto": "aeropuerto",
        "origen_destino": "origen_destino",
        "aerolinea_nombre": "aerolinea_nombre",
        "aeronave": "aeronave",
        "pasajeros": zero_if_missing(to_int(source_col("pasajeros")), "int"),
    }


def clean_flights(raw: DataFrame) -> DataFrame:
    """Domestic movements of one period with parsed date, time and passengers.

    Keeps rows whose classification is exactly 'Domestico' or 'Doméstico';
    fecha is a DATE or NULL, horaUTC valid 'HH:mm' text or NULL, pasajeros an
    INT with unreadable or missing counts as 0. Other columns are copied.
    """
    require_headers(raw, FLIGHT_HEADERS, "flight feed")
    return project(raw, flight_projection(), where=is_domestic())


def clean_airports(raw: DataFrame) -> DataFrame:
    """Every directory row in the fixed 21-column order.

    local -> aeropuerto, oaci -> oac; elev and distancia_ref become FLOAT,
    distancia_ref with NULL and NaN replaced by 0. Coordinates stay text.
    """
    require_headers(raw, AIRPORT_HEADERS, "airport feed")
    mapping: dict = {name: name for name in AIRPORT_COLUMNS}
    mapping["aeropuerto"] = "local"
    mapping["oac"] = "oaci"
    mapping["elev"] = to_float(source_col("elev"))
    mapping["distancia_ref"] = zero_if_missing(to_float(source_col("distancia_ref")), "float")
    return project(raw, mapping)


def rental_kept():
    """Predicate: a rating is present and the state is neither NULL nor excluded."""
    return present("rating") & excludes("location_state", EXCLUDED_STATE)


def rental_projection(extras: bool = False) -> dict:
    mapping: dict = {
        "fuelType": lower_text(source_col("fuel_type")),
        "rating": scale_to_int(source_col("rating"), 100),
        "renterTripsTaken": to_int(source_col("renter_trips_taken")),
        "reviewCount": to_int(source_col("review_count")),
        "city": "location_city",
        "country": "location_country",
        "state_code": "location_state",
        "owner_id": to_int(source_col("owner_id")),
        "rate_daily": to_int(source_col("rate_daily")),
        "make": "vehicle_make",
        "model": "vehicle_model",
        "year": to_int(source_col("vehicle_year")),
    }
    if extras:
        mapping["latitude"] = "location_latitude"
        mapping["latitude_int"] = scale_to_int(source_col("location_latitude"), 1_000_000)
        mapping["longitude"] = "location_longitude"
        mapping["longitude_int"] = scale_to_int(source_col("location_longitude"), 1_000_000)
        mapping["type"] = "vehicle_type"
    return mapping


def clean_rentals(raw: DataFrame, extras: bool = False) -> DataFrame:
    """Rated listings outside the excluded state, with numbers converted.

    fuelType is lower-cased (not trimmed); rating is hundredths cut toward zero
    in binary floating point; counts, owner, rate and year are the integer part
    of decimal text or NULL. `extras` appends the coordinate text, coordinates
    as integer microdegrees and the vehicle type.
    """
    required = RENTAL_HEADERS + (
        ("location_latitude", "location_longitude", "vehicle_type") if extras else ()
    )
    require_headers(raw, required, "rental feed")
    return project(raw, rental_projection(extras), where=rental_kept())


def state_kept():
    """Predicate: a postal code other than the excluded one, and a US area code."""
    return excludes("usps_state_abbreviation", EXCLUDED_STATE) & equals(
        "iso_3166_3_area_code", STATE_COUNTRY
    )


def clean_states(raw: DataFrame, extras: bool = False) -> DataFrame:
    """Code-to-name lookup of US states other than the excluded one.

    Repeated codes are kept. `extras` puts geo_point, geo_shape and Year first.
    """
    required = STATE_HEADERS + (("geo_point", "geo_shape", "year") if extras else ())
    require_headers(raw, required, "state feed")
    mapping: dict = {}
    if extras:
        mapping["geo_point"] = "geo_point"
        mapping["geo_shape"] = "geo_shape"
        mapping["Year"] = to_int(source_col("year"))
    mapping["state_name"] = "official_name_state"
    mapping["country"] = "iso_3166_3_area_code"
    mapping["state_code"] = "usps_state_abbreviation"
    return project(raw, mapping, where=state_kept())


def rental_analytics(raw_rentals: DataFrame, raw_states: DataFrame) -> DataFrame:
    """Clean rentals with the state name added, in the 11-column analytics order.

    A left join on the exact code: an unknown code gives a NULL name and a code
    listed twice in the lookup gives two rows. The lookup is small and fixed in
    size; Spark broadcasts it if that allows.
    """
    rentals = clean_rentals(raw_rentals)
    states = clean_states(raw_states)
    joined = enrich(rentals, states, "state_code", ["state_name"])
    return joined.select(*ANALYTICS_COLUMNS)


def clean_both_periods(raw_2021: DataFrame, raw_2022: DataFrame) -> DataFrame:
    """Clean each period separately (by header name) and append, repeats kept."""
    return clean_flights(raw_2021).unionByName(clean_flights(raw_2022))


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, over views named after the feeds.

_SQL_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _sql_strip(x: str) -> str:
    return _SQL_STRIP.format(x=x)


def _sql_int(x: str) -> str:
    t = _sql_strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN "
        f"TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"CASE WHEN regexp_extract({t}, '^[+-]?(\\d*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({t}, '^[+-]?(\\d*)', 1) END AS INTEGER) END"
    )


def _sql_double(x: str) -> str:
    t = _sql_strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _sql_float(x: str) -> str:
    t = _sql_strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"OR {t} = 'NaN' THEN TRY_CAST({t} AS FLOAT) END"
    )


def _sql_scaled(x: str, factor: int) -> str:
    return f"TRY_CAST(trunc({_sql_double(x)} * {factor}.0) AS INTEGER)"


def _sql_clean_flights(feed: str) -> str:
    return f"""SELECT
  CASE WHEN regexp_full_match(fecha, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
       THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END AS fecha,
  CASE WHEN regexp_full_match(hora_utc, '([01]\\d|2[0-3]):[0-5]\\d') THEN hora_utc END AS "horaUTC",
  clase_de_vuelo,
  clasificacion_vuelo AS clasificacion_de_vuelo,
  tipo_de_movimiento,
  aeropuerto,
  origen_destino,
  aerolinea_nombre,
  aeronave,
  coalesce({_sql_int('pasajeros')}, 0) AS pasajeros
FROM {feed}
WHERE clasificacion_vuelo IN ('Domestico', 'Doméstico')"""


CLEAN_FLIGHTS_2021_SQL = _sql_clean_flights("flights_2021")
CLEAN_FLIGHTS_2022_SQL = _sql_clean_flights("flights_2022")
CLEAN_FLIGHTS_SQL = f"{CLEAN_FLIGHTS_2021_SQL}\nUNION ALL\n{CLEAN_FLIGHTS_2022_SQL}"

CLEAN_AIRPORTS_SQL = f"""SELECT
  local AS aeropuerto, oaci AS oac, iata, tipo, denominacion, coordenadas, latitud, longitud,
  {_sql_float('elev')} AS elev,
  uom_elev, ref,
  CAST(coalesce(CASE WHEN isnan({_sql_float('distancia_ref')}) THEN NULL
                     ELSE {_sql_float('distancia_ref')} END, 0) AS FLOAT) AS distancia_ref,
  direccion_ref, condicion, control, region, uso, trafico, sna, concesionado, provincia
FROM airports"""


def _sql_clean_rentals(extras: bool = False) -> str:
    extra = ""
    if extras:
        extra = f""",
  location_latitude AS latitude,
  {_sql_scaled('location_latitude', 1000000)} AS latitude_int,
  location_longitude AS longitude,
  {_sql_scaled('location_longitude', 1000000)} AS longitude_int,
  vehicle_type AS type"""
    return f"""SELECT
  lower(fuel_type) AS "fuelType",
  {_sql_scaled('rating', 100)} AS rating,
  {_sql_int('renter_trips_taken')} AS "renterTripsTaken",
  {_sql_int('review_count')} AS "reviewCount",
  location_city AS city,
  location_country AS country,
  location_state AS state_code,
  {_sql_int('owner_id')} AS owner_id,
  {_sql_int('rate_daily')} AS rate_daily,
  vehicle_make AS make,
  vehicle_model AS model,
  {_sql_int('vehicle_year')} AS year{extra}
FROM rental_listings
WHERE rating IS NOT NULL AND location_state <> 'TX'"""


CLEAN_RENTALS_SQL = _sql_clean_rentals()
CLEAN_RENTALS_EXTRAS_SQL = _sql_clean_rentals(extras=True)

CLEAN_STATES_SQL = """SELECT official_name_state AS state_name,
  iso_3166_3_area_code AS country,
  usps_state_abbreviation AS state_code
FROM us_states
WHERE usps_state_abbreviation <> 'TX' AND iso_3166_3_area_code = 'USA'"""

CLEAN_STATES_EXTRAS_SQL = f"""SELECT geo_point, geo_shape, {_sql_int('year')} AS "Year",
  official_name_state AS state_name,
  iso_3166_3_area_code AS country,
  usps_state_abbreviation AS state_code
FROM us_states
WHERE usps_state_abbreviation <> 'TX' AND iso_3166_3_area_code = 'USA'"""

RENTAL_ANALYTICS_SQL = f"""SELECT r."fuelType", r.rating, r."renterTripsTaken", r."reviewCount", r.city,
  s.state_name, r.owner_id, r.rate_daily, r.make, r.model, r.year
FROM ({CLEAN_RENTALS_SQL}) r
LEFT JOIN ({CLEAN_STATES_SQL}) s ON r.state_code = s.state_code"""


def with_clean_flights(body: str) -> str:
    """Prefix a DuckDB query with the clean flight rows as CTE `clean`."""
    return f"WITH clean AS ({CLEAN_FLIGHTS_SQL})\n{body}"


def with_analytics(body: str) -> str:
    """Prefix a DuckDB query with the rental analytics rows as CTE `analytics`."""
    return f"WITH analytics AS ({RENTAL_ANALYTICS_SQL})\n{body}"


def with_clean_rentals(body: str) -> str:
    """Prefix a DuckDB query with the clean rental rows as CTE `rentals`."""
    return f"WITH rentals AS ({CLEAN_RENTALS_SQL})\n{body}"


def flight_month(c) -> F.Column:
    """First day of the movement's month (NULL when the date is NULL)."""
    return F.trunc(c, "month")
