"""Feed quality reports, quarantine splits and directory consistency checks.

Quality counts are computed in one pass: rows are first grouped by a digest of every raw
column (identical rows collapse on the map side), each distinct row carries
its check flags and multiplicity, and a final aggregation sums them. The same
pass yields the number of repeated rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions import (
    dms_to_degrees,
    is_decimal,
    is_float_text,
    parse_date,
    parse_time,
    to_double,
    to_int,
)
from feedworks.operators.relational import project
from feedworks.plans.cleaning import (
    DOMESTIC_CLASSES,
    EXCLUDED_STATE,
    FLIGHT_COLUMNS,
    _sql_double,
    _sql_int,
    _sql_strip,
    flight_projection,
    is_domestic,
)
from feedworks.sources.feeds import FLIGHT_HEADERS

FLIGHT_CHECKS = (
    "rows",
    "kept",
    "missing_date",
    "bad_date",
    "missing_time",
    "bad_time",
    "missing_passengers",
    "bad_passengers",
    "repeated_rows",
)
RENTAL_CHECKS = (
    "rows",
    "kept",
    "missing_rating",
    "bad_rating",
    "texas",
    "missing_state",
    "odd_state",
    "bad_year",
    "bad_rate",
    "repeated_rows",
)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _bad_int(name: str) -> Column:
    """Not NULL, yet not an optionally signed decimal number within 32 bits."""
    return F.col(name).isNotNull() & to_int(F.col(name)).isNull()


def flight_checks() -> dict[str, Column]:
    fecha, hora, pax = F.col("fecha"), F.col("hora_utc"), F.col("pasajeros")
    return {
        "kept": _true(F.col("clasificacion_vuelo").isin(list(DOMESTIC_CLASSES))),
        "missing_date": fecha.isNull(),
        "bad_date": fecha.isNotNull() & parse_date(fecha).isNull(),
        "missing_time": hora.isNull(),
        "bad_time": hora.isNotNull() & parse_time(hora).isNull(),
        "missing_passengers": pax.isNull(),
        "bad_passengers": _bad_int("pasajeros"),
    }


def rental_checks() -> dict[str, Column]:
    rating, state = F.col("rating"), F.col("location_state")
    year_text = F.col("vehicle_year")
    year_value = F.when(year_text.rlike(r"^\s*[+-]?\d+\s*$"), year_text.try_cast("int"))
    return {
        "kept": rating.isNotNull() & _true(state != F.lit(EXCLUDED_STATE)),
        "missing_rating": rating.isNull(),
        "bad_rating": rating.isNotNull() & ~_true(is_float_text(rating)),
        "texas": _true(state == F.lit(EXCLUDED_STATE)),
        "missing_state": state.isNull(),
        "odd_state": state.isNotNull() & ~state.rlike(r"^[A-Z]{2}\z"),
        "bad_year": F.col("vehicle_year").isNotNull()
        & ~_true(year_value.between(1900, 2100)),
        "bad_rate": ~_true(is_decimal(F.col("rate_daily"))),
    }


def check_counts(raw: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per check: how many raw rows it flags, plus 'rows' and 'repeated_rows'.

    Repeated rows have the same 128-bit digest (NULL equals NULL) and collapse before the
    shuffle. Digests and flags are short, so a task can group many different rows.
    """
    # With its length before it, each value keeps its place; NULL differs from any text.
    texts = [F.col(f"`{c}`").cast("string") for c in raw.columns]
    whole = F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])
    bits = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(checks.values())), F.lit(0))
    grouped = raw.groupBy(F.unhex(F.md5(whole)).alias("__row"), bits.alias("__flags")).agg(F.count(F.lit(1)).alias("__n"))
    flagged = grouped.select(
        "__n", *[(F.col("__flags").bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate(checks)]
    )
    totals = flagged.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        *[
            F.coalesce(F.sum(F.when(F.col(name), F.col("__n"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for name in checks
        ],
    )
    names = ["rows", *checks.keys(), "repeated_rows"]
    return totals.unpivot([], names, "check_name", "rows")


def flight_feed_quality_report(periods: Mapping[str, DataFrame]) -> DataFrame:
    """Per period and check: raw rows, kept rows and each kind of bad value."""
    parts = [
        check_counts(raw, flight_checks()).select(
            F.lit(period).alias("period"), "check_name", "rows"
        )
        for period, raw in periods.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rental_feed_quality_report(raw: DataFrame) -> DataFrame:
    """Per check: raw rental rows, kept rows and each kind of bad value."""
    return check_counts(raw, rental_checks())


def airport_directory_issues(airports_raw: DataFrame) -> DataFrame:
    """Rows per directory code and issue: repeated code, bad elevation, bad distance.

    One grouping by code gives the row count and the per-issue counts together;
    the three issues are then stacked into rows and empty ones dropped.
    """
    elev, dist = F.col("elev"), F.col("distancia_ref")
    per_code = airports_raw.groupBy("local").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(elev.isNotNull() & ~_true(is_decimal(elev))).alias("bad_elevation"),
        F.count_if(dist.isNotNull() & ~_true(is_decimal(dist))).alias("bad_distance"),
    )
    issues = per_code.select(
        "local",
        F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)).alias("repeated_code"),
        "bad_elevation",
        "bad_distance",
    )
    stacked = issues.unpivot(
        ["local"], ["repeated_code", "bad_elevation", "bad_distance"], "issue", "rows"
    )
    return stacked.where(F.col("rows") > 0).select(
        "local", "issue", F.col("rows").cast("bigint")
    )


def airport_coordinate_check(airports_raw: DataFrame, tolerance_deg: float = 1 / 3600) -> DataFrame:
    """Compare degrees-minutes-seconds text with decimal latitude and longitude.

    Only rows where all three values are readable are kept; mismatch is true
    when either coordinate differs by more than `tolerance_deg`.
    """
    lat_text, lon_text = dms_to_degrees(F.col("coordenadas"))
    lat, lon = to_double(F.col("latitud")), to_double(F.col("longitud"))
    rows = airports_raw.select(
        "local",
        lat_text.alias("lat_text"),
        lon_text.alias("lon_text"),
        lat.alias("__lat"),
        lon.alias("__lon"),
    ).where(
        F.col("lat_text").isNotNull()
        & F.col("lon_text").isNotNull()
        & F.col("__lat").isNotNull()
        & F.col("__lon").isNotNull()
    )
    tol = F.lit(tolerance_deg)
    mismatch = (F.abs(F.col("lat_text") - F.col("__lat")) > tol) | (
        F.abs(F.col("lon_text") - F.col("__lon")) > tol
    )
    return rows.select("local", "lat_text", "lon_text", mismatch.alias("mismatch"))


def flight_failure_reason() -> Column:
    """First failing check of a domestic flight row, or NULL when it passes."""
    fecha, hora = F.col("fecha"), F.col("hora_utc")
    return (
        F.when(parse_date(fecha).isNull(), F.lit("bad_date"))
        .when(parse_time(hora).isNull(), F.lit("bad_time"))
        .when(_bad_int("pasajeros"), F.lit("bad_passengers"))
    )


def split_flight_rows(raw: DataFrame, period: str) -> tuple[DataFrame, DataFrame]:
    """(passing clean rows, quarantined raw rows) of one period's domestic movements.

    Quarantined rows keep the raw text of the ten shared columns under their
    clean names, with the period and the first failing check.
    """
    domestic = raw.where(is_domestic()).withColumn("__reason", flight_failure_reason())
    passing = project(domestic.where(F.col("__reason").isNull()), flight_projection())
    quarantined = domestic.where(F.col("__reason").isNotNull()).select(
        F.lit(period).alias("period"),
        F.col("__reason").alias("reason"),
        *[F.col(src).alias(dst) for src, dst in zip(FLIGHT_HEADERS, FLIGHT_COLUMNS)],
    )
    return passing, quarantined


def quarantine_flight_rows(periods: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split every period's domestic rows into loadable and quarantined rows."""
    passing, held = None, None
    for period, raw in periods.items():
        p, q = split_flight_rows(raw, period)
        passing = p if passing is None else passing.unionByName(p)
        held = q if held is None else held.unionByName(q)
    return passing, held


def rental_failure_reason() -> Column:
    """First reason a rental listing is dropped or not fully converted, else NULL."""
    rating, state = F.col("rating"), F.col("location_state")
    numbers = ["renter_trips_taken", "review_count", "owner_id", "rate_daily", "vehicle_year"]
    any_bad = _bad_int(numbers[0])
    for name in numbers[1:]:
        any_bad = any_bad | _bad_int(name)
    return (
        F.when(rating.isNull(), F.lit("missing_rating"))
        .when(state.isNull(), F.lit("missing_state"))
        .when(state == F.lit(EXCLUDED_STATE), F.lit("excluded_state"))
        .when(~_true(is_float_text(rating)), F.lit("bad_rating"))
        .when(_true(any_bad), F.lit("bad_number"))
    )


def quarantine_rental_rows(raw: DataFrame) -> DataFrame:
    """Every listing the analytics load drops or cannot fully convert, with the first reason."""
    return (
        raw.withColumn("__reason", rental_failure_reason())
        .where(F.col("__reason").isNotNull())
        .select(
            F.col("__reason").alias("reason"),
            F.col("owner_id"),
            F.col("rating"),
            F.col("location_state").alias("state_code"),
            F.col("rate_daily"),
        )
    )


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL, over views named after the feeds.


def _sql_unpivot(select: str, names: tuple[str, ...], prefix: str = "") -> str:
    cols = ", ".join(names)
    return f"SELECT {prefix}check_name, rows FROM (UNPIVOT ({select}) ON {cols} INTO NAME check_name VALUE rows)"


def _sql_flight_quality(feed: str, period: str) -> str:
    date_ok = (
        "(regexp_full_match(fecha, '\\d{2}/\\d{2}/\\d{4}') "
        "AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL)"
    )
    time_ok = "regexp_full_match(hora_utc, '([01]\\d|2[0-3]):[0-5]\\d')"
    select = f"""SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE clasificacion_vuelo IN ('Domestico', 'Doméstico')) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE fecha IS NULL) AS BIGINT) AS missing_date,
  CAST(count(*) FILTER (WHERE fecha IS NOT NULL AND NOT coalesce({date_ok}, false)) AS BIGINT) AS bad_date,
  CAST(count(*) FILTER (WHERE hora_utc IS NULL) AS BIGINT) AS missing_time,
  CAST(count(*) FILTER (WHERE hora_utc IS NOT NULL AND NOT {time_ok}) AS BIGINT) AS bad_time,
  CAST(count(*) FILTER (WHERE pasajeros IS NULL) AS BIGINT) AS missing_passengers,
  CAST(count(*) FILTER (WHERE pasajeros IS NOT NULL AND {_sql_int('pasajeros')} IS NULL) AS BIGINT)
    AS bad_passengers,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS BIGINT) AS repeated_rows
FROM {feed}"""
    return _sql_unpivot(select, FLIGHT_CHECKS, prefix=f"'{period}' AS period, ")


FLIGHT_FEED_QUALITY_REPORT_SQL = (
    _sql_flight_quality("flights_2021", "2021")
    + "\nUNION ALL\n"
    + _sql_flight_quality("flights_2022", "2022")
)

_RENTAL_YEAR = _sql_strip("vehicle_year")
RENTAL_FEED_QUALITY_REPORT_SQL = _sql_unpivot(
    f"""SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE rating IS NOT NULL AND location_state <> 'TX') AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS missing_rating,
  CAST(count(*) FILTER (WHERE rating IS NOT NULL AND {_sql_double('rating')} IS NULL) AS BIGINT)
    AS bad_rating,
  CAST(count(*) FILTER (WHERE location_state = 'TX') AS BIGINT) AS texas,
  CAST(count(*) FILTER (WHERE location_state IS NULL) AS BIGINT) AS missing_state,
  CAST(count(*) FILTER (WHERE location_state IS NOT NULL
       AND NOT regexp_full_match(location_state, '[A-Z]{{2}}')) AS BIGINT) AS odd_state,
  CAST(count(*) FILTER (WHERE vehicle_year IS NOT NULL AND NOT coalesce(
       regexp_full_match({_RENTAL_YEAR}, '[+-]?\\d+')
       AND TRY_CAST({_RENTAL_YEAR} AS INTEGER) BETWEEN 1900 AND 2100, false)) AS BIGINT) AS bad_year,
  CAST(count(*) FILTER (WHERE NOT coalesce(
       regexp_full_match({_sql_strip('rate_daily')}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)'), false))
       AS BIGINT) AS bad_rate,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_listings)) AS BIGINT)
    AS repeated_rows
FROM rental_listings""",
    RENTAL_CHECKS,
)

_DEC = "'[+-]?(\\d+\\.?\\d*|\\.\\d+)'"
AIRPORT_DIRECTORY_ISSUES_SQL = f"""WITH per_code AS (
  SELECT local, count(*) AS n,
    count(*) FILTER (WHERE elev IS NOT NULL
      AND NOT coalesce(regexp_full_match({_sql_strip('elev')}, {_DEC}), false)) AS bad_elevation,
    count(*) FILTER (WHERE distancia_ref IS NOT NULL
      AND NOT coalesce(regexp_full_match({_sql_strip('distancia_ref')}, {_DEC}), false)) AS bad_distance
  FROM airports GROUP BY local)
SELECT local, 'repeated_code' AS issue, CAST(n AS BIGINT) AS rows FROM per_code WHERE n > 1
UNION ALL SELECT local, 'bad_elevation', CAST(bad_elevation AS BIGINT) FROM per_code WHERE bad_elevation > 0
UNION ALL SELECT local, 'bad_distance', CAST(bad_distance AS BIGINT) FROM per_code WHERE bad_distance > 0"""


def _sql_flight_reason() -> str:
    return f"""CASE
    WHEN NOT coalesce(regexp_full_match(fecha, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
                      AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL, false) THEN 'bad_date'
    WHEN NOT coalesce(regexp_full_match(hora_utc, '([01]\\d|2[0-3]):[0-5]\\d'), false) THEN 'bad_time'
    WHEN pasajeros IS NOT NULL AND {_sql_int('pasajeros')} IS NULL THEN 'bad_passengers'
  END"""


def _sql_quarantine(feed: str, period: str) -> str:
    return f"""SELECT '{period}' AS period, reason, fecha, hora_utc AS "horaUTC", clase_de_vuelo,
  clasificacion_vuelo AS clasificacion_de_vuelo, tipo_de_movimiento, aeropuerto, origen_destino,
  aerolinea_nombre, aeronave, pasajeros
FROM (SELECT *, {_sql_flight_reason()} AS reason FROM {feed}
      WHERE clasificacion_vuelo IN ('Domestico', 'Doméstico'))
WHERE reason IS NOT NULL"""


QUARANTINE_FLIGHT_ROWS_SQL = (
    _sql_quarantine("flights_2021", "2021")
    + "\nUNION ALL\n"
    + _sql_quarantine("flights_2022", "2022")
)

_BAD_NUMBERS = " OR ".join(
    f"({c} IS NOT NULL AND {_sql_int(c)} IS NULL)"
    for c in ("renter_trips_taken", "review_count", "owner_id", "rate_daily", "vehicle_year")
)
QUARANTINE_RENTAL_ROWS_SQL = f"""SELECT reason, owner_id, rating, location_state AS state_code, rate_daily
FROM (SELECT *, CASE
    WHEN rating IS NULL THEN 'missing_rating'
    WHEN location_state IS NULL THEN 'missing_state'
    WHEN location_state = 'TX' THEN 'excluded_state'
    WHEN {_sql_double('rating')} IS NULL THEN 'bad_rating'
    WHEN {_BAD_NUMBERS} THEN 'bad_number'
  END AS reason FROM rental_listings)
WHERE reason IS NOT NULL"""

_DMS_NUM = "(\\d+(?:\\.\\d+)?)"
_DMS_PART = f"\\s*{_DMS_NUM}\\s*°\\s*{_DMS_NUM}\\s*''\\s*{_DMS_NUM}\\s*\"\\s*([NSEW])\\s*"
_DMS_RE = f"^{_DMS_PART}{_DMS_PART}$"


def _sql_dms_part(i: int) -> str:
    g = 4 * i
    mag = (
        f"(CAST(regexp_extract(coordenadas, '{_DMS_RE}', {g + 1}) AS DOUBLE)"
        f" + CAST(regexp_extract(coordenadas, '{_DMS_RE}', {g + 2}) AS DOUBLE) / 60.0"
        f" + CAST(regexp_extract(coordenadas, '{_DMS_RE}', {g + 3}) AS DOUBLE) / 3600.0)"
    )
    hemi = f"regexp_extract(coordenadas, '{_DMS_RE}', {g + 4})"
    return f"CASE WHEN {hemi} IN ('S', 'W') THEN -{mag} ELSE {mag} END", hemi


def _sql_coordinate_check() -> str:
    v1, h1 = _sql_dms_part(0)
    v2, h2 = _sql_dms_part(1)
    first_lat = f"({h1} IN ('N', 'S') AND {h2} IN ('E', 'W'))"
    second_lat = f"({h2} IN ('N', 'S') AND {h1} IN ('E', 'W'))"
    return f"""SELECT local, lat_text, lon_text,
  abs(lat_text - lat) > 1.0 / 3600 OR abs(lon_text - lon) > 1.0 / 3600 AS mismatch
FROM (SELECT local,
    CASE WHEN regexp_matches(coordenadas, '{_DMS_RE}') AND {first_lat} THEN {v1}
         WHEN regexp_matches(coordenadas, '{_DMS_RE}') AND {second_lat} THEN {v2} END AS lat_text,
    CASE WHEN regexp_matches(coordenadas, '{_DMS_RE}') AND {first_lat} THEN {v2}
         WHEN regexp_matches(coordenadas, '{_DMS_RE}') AND {second_lat} THEN {v1} END AS lon_text,
    {_sql_double('latitud')} AS lat, {_sql_double('longitud')} AS lon
  FROM airports)
WHERE lat_text IS NOT NULL AND lon_text IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""


AIRPORT_COORDINATE_CHECK_SQL = _sql_coordinate_check()
