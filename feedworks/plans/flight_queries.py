"""Analytical queries over clean domestic flight movements.

Every query takes the clean rows (both periods cleaned and appended, repeats
kept) and, where needed, the raw aerodrome directory. Aggregations group first
so Spark combines partial results on the map side before any shuffle; windows
and ranks run only over the already aggregated rows, where a partition holds
at most one row per airport or day. Lookups against the directory (a fixed
size feed) are left to Spark, which broadcasts them if their size allows.

Each `*_SQL` constant states the query in DuckDB SQL over views named after
the feeds; tests compare the Spark result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import to_double
from feedworks.functions.geo import haversine_km
from feedworks.operators.ranking import first_n, rank_within
from feedworks.operators.relational import distinct_rows, newest_first, rows_in_both
from feedworks.plans.cleaning import (
    CLEAN_FLIGHTS_2021_SQL,
    CLEAN_FLIGHTS_2022_SQL,
    flight_month,
    with_clean_flights,
)

TAKEOFF = "Despegue"
LANDING = "Aterrizaje"


def _count_where(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def daily_movements(clean: DataFrame) -> DataFrame:
    """Movements, take-offs, landings and passengers per dated day."""
    return (
        clean.where(F.col("fecha").isNotNull())
        .groupBy("fecha")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            _count_where(F.col("tipo_de_movimiento") == TAKEOFF).alias("takeoffs"),
            _count_where(F.col("tipo_de_movimiento") == LANDING).alias("landings"),
            F.sum("pasajeros").cast("bigint").alias("passengers"),
        )
    )


DAILY_MOVEMENTS_SQL = with_clean_flights(
    """SELECT fecha, CAST(count(*) AS BIGINT) AS movements,
  CAST(count(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS BIGINT) AS takeoffs,
  CAST(count(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS BIGINT) AS landings,
  CAST(sum(pasajeros) AS BIGINT) AS passengers
FROM clean WHERE fecha IS NOT NULL GROUP BY fecha"""
)


def monthly_airport_traffic(clean: DataFrame) -> DataFrame:
    """Movements and passengers per airport and calendar month (first day of month)."""
    return (
        clean.where(F.col("fecha").isNotNull())
        .groupBy("aeropuerto", flight_month(F.col("fecha")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("pasajeros").cast("bigint").alias("passengers"),
        )
    )


MONTHLY_AIRPORT_TRAFFIC_SQL = with_clean_flights(
    """SELECT aeropuerto, CAST(date_trunc('month', fecha) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS movements, CAST(sum(pasajeros) AS BIGINT) AS passengers
FROM clean WHERE fecha IS NOT NULL GROUP BY 1, 2"""
)


def airport_totals(clean: DataFrame) -> DataFrame:
    """Passengers and movements per reporting airport."""
    return clean.groupBy("aeropuerto").agg(
        F.sum("pasajeros").cast("bigint").alias("passengers"),
        F.count(F.lit(1)).alias("movements"),
    )


def top_airports_by_passengers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n airports with the most passengers, ties by code, ranked 1..n."""
    order = [F.col("passengers").desc(), F.col("aeropuerto").asc()]
    return first_n(airport_totals(clean), order, n).select(
        "rank", "aeropuerto", "passengers", "movements"
    )


TOP_AIRPORTS_BY_PASSENGERS_SQL = with_clean_flights(
    """SELECT CAST(row_number() OVER (ORDER BY passengers DESC, aeropuerto) AS INTEGER) AS rank,
  aeropuerto, passengers, movements
FROM (SELECT aeropuerto, CAST(sum(pasajeros) AS BIGINT) AS passengers,
             CAST(count(*) AS BIGINT) AS movements FROM clean GROUP BY aeropuerto)
QUALIFY rank <= 10"""
)


def airline_passenger_totals(clean: DataFrame) -> DataFrame:
    """Movements, passengers and distinct airports served per operator name."""
    return clean.groupBy("aerolinea_nombre").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("pasajeros").cast("bigint").alias("passengers"),
        F.countDistinct("aeropuerto").alias("airports"),
    )


AIRLINE_PASSENGER_TOTALS_SQL = with_clean_flights(
    """SELECT aerolinea_nombre, CAST(count(*) AS BIGINT) AS movements,
  CAST(sum(pasajeros) AS BIGINT) AS passengers,
  CAST(count(DISTINCT aeropuerto) AS BIGINT) AS airports
FROM clean GROUP BY aerolinea_nombre"""
)


def route_pairs(clean: DataFrame) -> DataFrame:
    """Movements and passengers per unordered airport pair (smaller code first)."""
    a, b = F.col("aeropuerto"), F.col("origen_destino")
    return (
        clean.where(b.isNotNull())
        .groupBy(F.least(a, b).alias("airport_a"), F.greatest(a, b).alias("airport_b"))
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("pasajeros").cast("bigint").alias("passengers"),
        )
    )


ROUTE_PAIR_COUNTS_SQL = with_clean_flights(
    """SELECT least(aeropuerto, origen_destino) AS airport_a,
  greatest(aeropuerto, origen_destino) AS airport_b,
  CAST(count(*) AS BIGINT) AS movements, CAST(sum(pasajeros) AS BIGINT) AS passengers
FROM clean WHERE origen_destino IS NOT NULL GROUP BY 1, 2"""
)


def _directory_details(airports_raw: DataFrame) -> DataFrame:
    return airports_raw.select(
        F.col("local").alias("aeropuerto"),
        F.col("denominacion").alias("airport_name"),
        F.col("tipo").alias("airport_type"),
        F.col("provincia").alias("airport_province"),
    )


def flights_with_airport_details(clean: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Every clean movement with its reporting aerodrome's name, type and province.

    One row per directory match (a code listed twice doubles its flights); an
    unmatched flight appears once with NULL details. The directory is broadcast
    after a size check, so the skewed airport codes never shuffle.
    """
    details = _directory_details(airports_raw)
    return clean.join(details, "aeropuerto", "left").select(
        *clean.columns, "airport_name", "airport_type", "airport_province"
    )


FLIGHTS_WITH_AIRPORT_DETAILS_SQL = with_clean_flights(
    """SELECT c.*, a.denominacion AS airport_name, a.tipo AS airport_type,
  a.provincia AS airport_province
FROM clean c LEFT JOIN airports a ON c.aeropuerto = a.local"""
)


def traffic_by_province(clean: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Movements and passengers per province of the reporting aerodrome.

    Flights are first reduced to one row per airport, and only those rows meet
    the directory; the result equals grouping the per-match detail rows.
    """
    per_airport = airport_totals(clean)
    provinces = airports_raw.select(F.col("local").alias("aeropuerto"), F.col("provincia"))
    return (
        per_airport.join(provinces, "aeropuerto", "left")
        .groupBy(F.col("provincia").alias("airport_province"))
        .agg(
            F.sum("movements").cast("bigint").alias("movements"),
            F.sum("passengers").cast("bigint").alias("passengers"),
        )
    )


TRAFFIC_BY_PROVINCE_SQL = with_clean_flights(
    """SELECT a.provincia AS airport_province, CAST(count(*) AS BIGINT) AS movements,
  CAST(sum(c.pasajeros) AS BIGINT) AS passengers
FROM clean c LEFT JOIN airports a ON c.aeropuerto = a.local GROUP BY 1"""
)


def daily_airport_movements(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("fecha").isNotNull())
        .groupBy("fecha", "aeropuerto")
        .agg(F.count(F.lit(1)).alias("movements"))
    )


def airport_daily_rank(clean: DataFrame, top: int = 3) -> DataFrame:
    """Per day, airports whose competition rank by movements is at most `top`."""
    ranked = rank_within(daily_airport_movements(clean), ["fecha"], "movements", top)
    return ranked.select("fecha", "aeropuerto", "movements", F.col("rank").cast("int"))


AIRPORT_DAILY_RANK_SQL = with_clean_flights(
    """SELECT fecha, aeropuerto, movements,
  CAST(rank() OVER (PARTITION BY fecha ORDER BY movements DESC) AS INTEGER) AS rank
FROM (SELECT fecha, aeropuerto, CAST(count(*) AS BIGINT) AS movements
      FROM clean WHERE fecha IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3"""
)


def rolling_seven_day_passengers(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per airport and active day: that day's passengers and the trailing `days` calendar days."""
    daily = (
        clean.where(F.col("fecha").isNotNull())
        .groupBy("aeropuerto", "fecha")
        .agg(F.sum("pasajeros").cast("bigint").alias("passengers"))
        .withColumn("__day", F.unix_date("fecha"))
    )
    w = Window.partitionBy("aeropuerto").orderBy("__day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "aeropuerto",
        "fecha",
        "passengers",
        F.sum("passengers").over(w).cast("bigint").alias("passengers_7d"),
    )


ROLLING_SEVEN_DAY_PASSENGERS_SQL = with_clean_flights(
    """SELECT aeropuerto, fecha, passengers,
  CAST(sum(passengers) OVER (PARTITION BY aeropuerto ORDER BY fecha
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS passengers_7d
FROM (SELECT aeropuerto, fecha, CAST(sum(pasajeros) AS BIGINT) AS passengers
      FROM clean WHERE fecha IS NOT NULL GROUP BY 1, 2)"""
)


def movement_type_pivot(clean: DataFrame) -> DataFrame:
    """Take-offs, landings and other movement types side by side per airport."""
    tipo = F.col("tipo_de_movimiento")
    return (
        clean.groupBy("aeropuerto")
        .agg(
            _count_where(tipo == TAKEOFF).alias("takeoffs"),
            _count_where(tipo == LANDING).alias("landings"),
            F.count(F.lit(1)).alias("__all"),
        )
        .select(
            "aeropuerto",
            "takeoffs",
            "landings",
            (F.col("__all") - F.col("takeoffs") - F.col("landings")).alias("other"),
            (F.col("takeoffs") - F.col("landings")).alias("balance"),
        )
    )


MOVEMENT_TYPE_PIVOT_SQL = with_clean_flights(
    """SELECT aeropuerto,
  CAST(count(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS BIGINT) AS takeoffs,
  CAST(count(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS BIGINT) AS landings,
  CAST(count(*) FILTER (WHERE tipo_de_movimiento IS NULL
       OR tipo_de_movimiento NOT IN ('Despegue', 'Aterrizaje')) AS BIGINT) AS other,
  CAST(count(*) FILTER (WHERE tipo_de_movimiento = 'Despegue')
     - count(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS BIGINT) AS balance
FROM clean GROUP BY aeropuerto"""
)


def _hour(c: str = "horaUTC") -> F.Column:
    return F.substring(F.col(c), 1, 2).try_cast("int")


def hourly_movement_profile(clean: DataFrame) -> DataFrame:
    """Movements, passengers and share of all movements per hour of day (NULL hour a group)."""
    per_hour = clean.groupBy(_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("pasajeros").cast("bigint").alias("passengers"),
    )
    total = F.sum("movements").over(Window.partitionBy())
    return per_hour.select(
        "hour", "movements", "passengers", (F.col("movements") / total).alias("share")
    )


HOURLY_MOVEMENT_PROFILE_SQL = with_clean_flights(
    """SELECT hour, movements, passengers, movements / sum(movements) OVER () AS share
FROM (SELECT CAST(substr("horaUTC", 1, 2) AS INTEGER) AS hour,
             CAST(count(*) AS BIGINT) AS movements, CAST(sum(pasajeros) AS BIGINT) AS passengers
      FROM clean GROUP BY 1)"""
)


def traffic_cube_airline_month(clean: DataFrame) -> DataFrame:
    """Movements and passengers for every operator and month, with subtotals and total."""
    # Group first: the cube then copies one row per operator and month, not every flight.
    monthly = clean.groupBy("aerolinea_nombre", flight_month(F.col("fecha")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pasajeros").alias("carried")
    )
    return (
        monthly.cube("aerolinea_nombre", "month")
        .agg(
            (F.grouping("aerolinea_nombre") == 1).alias("all_airlines"),
            (F.grouping("month") == 1).alias("all_months"),
            F.sum("n").alias("movements"),
            F.sum("carried").cast("bigint").alias("passengers"),
        )
        .select("aerolinea_nombre", "month", "all_airlines", "all_months", "movements", "passengers")
    )


TRAFFIC_CUBE_AIRLINE_MONTH_SQL = with_clean_flights(
    """SELECT aerolinea_nombre, month,
  grouping(aerolinea_nombre) = 1 AS all_airlines, grouping(month) = 1 AS all_months,
  CAST(count(*) AS BIGINT) AS movements, CAST(sum(pasajeros) AS BIGINT) AS passengers
FROM (SELECT aerolinea_nombre, CAST(date_trunc('month', fecha) AS DATE) AS month, pasajeros
      FROM clean)
GROUP BY CUBE (aerolinea_nombre, month)"""
)


def _codes_by_role(clean: DataFrame) -> DataFrame:
    """(code, role, movements) for non-NULL codes in each code column."""
    stacked = clean.select(
        F.explode(
            F.array(
                F.struct(F.col("aeropuerto").alias("code"), F.lit("aeropuerto").alias("role")),
                F.struct(
                    F.col("origen_destino").alias("code"), F.lit("origen_destino").alias("role")
                ),
            )
        ).alias("r")
    ).select("r.code", "r.role")
    return (
        stacked.where(F.col("code").isNotNull())
        .groupBy("code", "role")
        .agg(F.count(F.lit(1)).alias("movements"))
    )


def _directory_codes(airports_raw: DataFrame) -> DataFrame:
    return airports_raw.select(F.col("local").alias("code")).where(F.col("code").isNotNull()).distinct()


def unknown_airport_codes(clean: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Codes used as reporting airport or counterpart that the directory does not list.

    Movements are counted per (code, role) first; only those few rows meet the
    directory codes in an anti join.
    """
    listed = _directory_codes(airports_raw)
    return _codes_by_role(clean).join(listed, "code", "left_anti")


UNKNOWN_AIRPORT_CODES_SQL = with_clean_flights(
    """SELECT code, role, CAST(count(*) AS BIGINT) AS movements
FROM (SELECT aeropuerto AS code, 'aeropuerto' AS role FROM clean
      UNION ALL SELECT origen_destino, 'origen_destino' FROM clean)
WHERE code IS NOT NULL AND code NOT IN (SELECT local FROM airports WHERE local IS NOT NULL)
GROUP BY 1, 2"""
)


def idle_airports(clean: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Directory codes that no clean movement uses as airport or counterpart."""
    used = (
        clean.select(F.explode(F.array("aeropuerto", "origen_destino")).alias("aeropuerto"))
        .where(F.col("aeropuerto").isNotNull())
        .distinct()
    )
    listed = airports_raw.select(F.col("local").alias("aeropuerto")).distinct()
    return listed.join(used, "aeropuerto", "left_anti")


IDLE_AIRPORTS_SQL = with_clean_flights(
    """SELECT DISTINCT local AS aeropuerto FROM airports
WHERE local NOT IN (SELECT aeropuerto FROM clean WHERE aeropuerto IS NOT NULL
                    UNION SELECT origen_destino FROM clean WHERE origen_destino IS NOT NULL)"""
)


def period_overlap_rows(clean_2021: DataFrame, clean_2022: DataFrame) -> DataFrame:
    """Distinct clean rows that occur in both periods."""
    return rows_in_both(clean_2021, clean_2022)


PERIOD_OVERLAP_ROWS_SQL = (
    f"SELECT * FROM ({CLEAN_FLIGHTS_2021_SQL}) INTERSECT SELECT * FROM ({CLEAN_FLIGHTS_2022_SQL})"
)


def late_reported_movements(clean_2022: DataFrame, period_start: str = "2022-01-01") -> DataFrame:
    """Rows delivered with the second period but dated before it began."""
    return clean_2022.where(F.col("fecha") < F.lit(period_start).cast("date"))


LATE_REPORTED_MOVEMENTS_SQL = (
    f"SELECT * FROM ({CLEAN_FLIGHTS_2022_SQL}) WHERE fecha < DATE '2022-01-01'"
)


def aircraft_first_last_seen(clean: DataFrame) -> DataFrame:
    """First and last dated day, movements and distinct airports per aircraft model."""
    return (
        clean.where(F.col("aeronave").isNotNull())
        .groupBy("aeronave")
        .agg(
            F.min("fecha").alias("first_seen"),
            F.max("fecha").alias("last_seen"),
            F.count(F.lit(1)).alias("movements"),
            F.countDistinct("aeropuerto").alias("airports"),
        )
    )


AIRCRAFT_FIRST_LAST_SEEN_SQL = with_clean_flights(
    """SELECT aeronave, min(fecha) AS first_seen, max(fecha) AS last_seen,
  CAST(count(*) AS BIGINT) AS movements, CAST(count(DISTINCT aeropuerto) AS BIGINT) AS airports
FROM clean WHERE aeronave IS NOT NULL GROUP BY aeronave"""
)


def airline_share_by_airport(clean: DataFrame) -> DataFrame:
    """Each operator's share of all movements at each airport."""
    per_pair = clean.groupBy("aeropuerto", "aerolinea_nombre").agg(
        F.count(F.lit(1)).alias("movements")
    )
    airport_total = F.sum("movements").over(Window.partitionBy("aeropuerto"))
    return per_pair.select(
        "aeropuerto",
        "aerolinea_nombre",
        "movements",
        (F.col("movements") / airport_total).alias("share"),
    )


AIRLINE_SHARE_BY_AIRPORT_SQL = with_clean_flights(
    """SELECT aeropuerto, aerolinea_nombre, movements,
  movements / sum(movements) OVER (PARTITION BY aeropuerto) AS share
FROM (SELECT aeropuerto, aerolinea_nombre, CAST(count(*) AS BIGINT) AS movements
      FROM clean GROUP BY 1, 2)"""
)


def airport_positions(airports_raw: DataFrame) -> DataFrame:
    """(code, lat, lon) for directory codes whose every listing gives the same readable position."""
    pos = airports_raw.select(
        F.col("local").alias("code"),
        to_double(F.col("latitud")).alias("lat"),
        to_double(F.col("longitud")).alias("lon"),
    )
    grouped = pos.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("lat").alias("n_lat"),
        F.count("lon").alias("n_lon"),
        F.min("lat").alias("lat"),
        F.max("lat").alias("lat_hi"),
        F.min("lon").alias("lon"),
        F.max("lon").alias("lon_hi"),
    )
    return grouped.where(
        F.col("code").isNotNull()
        & (F.col("n") == F.col("n_lat"))
        & (F.col("n") == F.col("n_lon"))
        & (F.col("lat") == F.col("lat_hi"))
        & (F.col("lon") == F.col("lon_hi"))
    ).select("code", "lat", "lon")


def route_distances(clean: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Great-circle distance of every flown pair whose two positions are known."""
    pos = airport_positions(airports_raw)
    a = pos.select(F.col("code").alias("airport_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = pos.select(F.col("code").alias("airport_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    pairs = route_pairs(clean).join(a, "airport_a").join(b, "airport_b")
    return pairs.select(
        "airport_a",
        "airport_b",
        haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")).alias(
            "distance_km"
        ),
        "movements",
    )


_SQL_DEC = "'^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'"
ROUTE_DISTANCES_SQL = with_clean_flights(
    f""", pos_raw AS (
  SELECT local AS code,
    CASE WHEN regexp_matches(latitud, {_SQL_DEC}) THEN TRY_CAST(trim(latitud) AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(longitud, {_SQL_DEC}) THEN TRY_CAST(trim(longitud) AS DOUBLE) END AS lon
  FROM airports),
pos AS (
  SELECT code, min(lat) AS lat, min(lon) AS lon FROM pos_raw WHERE code IS NOT NULL GROUP BY code
  HAVING count(*) = count(lat) AND count(*) = count(lon) AND min(lat) = max(lat) AND min(lon) = max(lon)),
pairs AS (
  SELECT least(aeropuerto, origen_destino) AS airport_a, greatest(aeropuerto, origen_destino) AS airport_b,
    CAST(count(*) AS BIGINT) AS movements
  FROM clean WHERE origen_destino IS NOT NULL GROUP BY 1, 2)
SELECT p.airport_a, p.airport_b,
  2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
     pow(sin(radians(b.lat - a.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS distance_km,
  p.movements
FROM pairs p JOIN pos a ON p.airport_a = a.code JOIN pos b ON p.airport_b = b.code"""
)


def busiest_hour_per_airport(clean: DataFrame) -> DataFrame:
    """Per airport, the hour with most movements (ties to the smallest hour) and its share."""
    per_hour = (
        clean.where(F.col("horaUTC").isNotNull())
        .groupBy("aeropuerto", _hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    best = per_hour.groupBy("aeropuerto").agg(
        F.max(F.struct(F.col("movements"), (-F.col("hour")).alias("neg_hour"))).alias("top"),
        F.sum("movements").alias("timed"),
    )
    return best.select(
        "aeropuerto",
        (-F.col("top.neg_hour")).cast("int").alias("hour"),
        F.col("top.movements").alias("movements"),
        (F.col("top.movements") / F.col("timed")).alias("share"),
    )


BUSIEST_HOUR_PER_AIRPORT_SQL = with_clean_flights(
    """SELECT aeropuerto, hour, movements, movements / timed AS share FROM (
  SELECT aeropuerto, hour, movements, sum(movements) OVER (PARTITION BY aeropuerto) AS timed,
    row_number() OVER (PARTITION BY aeropuerto ORDER BY movements DESC, hour) AS rn
  FROM (SELECT aeropuerto, CAST(substr("horaUTC", 1, 2) AS INTEGER) AS hour,
               CAST(count(*) AS BIGINT) AS movements
        FROM clean WHERE "horaUTC" IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1"""
)


def distinct_flights(clean: DataFrame) -> DataFrame:
    """Each distinct clean row once (NULL equals NULL, exact text)."""
    return distinct_rows(clean)


DISTINCT_FLIGHTS_SQL = with_clean_flights("SELECT DISTINCT * FROM clean")


def sort_flights_newest_first(clean: DataFrame) -> DataFrame:
    """All clean rows, newest date first, undated rows last; within a date the latest time first.

    Time and airport tell most rows of a date apart, so the sort seldom has to hash whole rows
    to compare two of them.
    """
    return newest_first(clean, "fecha", F.col("horaUTC").desc_nulls_last(), "aeropuerto")


def approx_distinct_aircraft(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft models per airport."""
    return clean.groupBy("aeropuerto").agg(
        F.approx_count_distinct("aeronave", rsd).cast("double").alias("distinct_aircraft")
    )


def approx_passenger_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of passengers per movement for each named operator.

    Uses mergeable quantile sketches, so each operator's rows are summarised on
    the map side; the rank error is at most 1/accuracy of the group size.
    """
    named = clean.where(
        F.col("aerolinea_nombre").isNotNull() & (F.col("aerolinea_nombre") != F.lit("0"))
    )
    q = F.percentile_approx("pasajeros", [0.5, 0.9, 0.99], accuracy)
    agg = named.groupBy("aerolinea_nombre").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select(
        "aerolinea_nombre",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def route_weekday_profile(clean: DataFrame) -> DataFrame:
    """Movements per unordered airport pair and ISO weekday, relative to the pair's daily mean.

    weekday runs 1 (Monday) to 7 (Sunday); ratio = movements / (pair movements / 7), so a
    route flown evenly scores 1 every day and a weekend-only route scores 0 on weekdays
    (weekdays without movements have no row). Dated rows with a counterpart only.
    """
    a, b = F.col("aeropuerto"), F.col("origen_destino")
    per_day = (
        clean.where(F.col("fecha").isNotNull() & b.isNotNull())
        .groupBy(
            F.least(a, b).alias("airport_a"),
            F.greatest(a, b).alias("airport_b"),
            (F.weekday("fecha") + 1).alias("weekday"),
        )
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    pair_total = F.sum("movements").over(Window.partitionBy("airport_a", "airport_b"))
    return per_day.select(
        "airport_a",
        "airport_b",
        F.col("weekday").cast("int"),
        "movements",
        (F.col("movements") / (pair_total / F.lit(7.0))).alias("ratio"),
    )


ROUTE_WEEKDAY_PROFILE_SQL = with_clean_flights(
    """SELECT airport_a, airport_b, weekday, movements,
  movements / (sum(movements) OVER (PARTITION BY airport_a, airport_b) / 7.0) AS ratio
FROM (SELECT least(aeropuerto, origen_destino) AS airport_a,
             greatest(aeropuerto, origen_destino) AS airport_b,
             CAST(isodow(fecha) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS movements
      FROM clean WHERE fecha IS NOT NULL AND origen_destino IS NOT NULL GROUP BY 1, 2, 3)"""
)
