"""Flights as journeys: leg times, connections with one change and earliest arrivals.

Movements are single reports of a take-off or a landing; nothing in them says which two
belong together. All functions take clean movements and count time in whole minutes since
1970, so a flight or a wait may cross midnight.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.plans.cleaning import with_clean_flights
from feedworks.plans.flight_queries import LANDING, TAKEOFF
from feedworks.session import checkpoint_root

DAY = 1440
#: A landing belongs to a take-off at most so many minutes earlier.
LONGEST_FLIGHT = 720
#: A change of planes takes from one hour to four.
SHORTEST_WAIT, LONGEST_WAIT = 60, 240


def minute_of_day(clock: Column) -> Column:
    """Minutes from midnight to an 'HH:mm' time."""
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def minute_of(day: Column, clock: Column) -> Column:
    """Minutes from 1970-01-01 00:00 to a day and its 'HH:mm' time; NULL if either is missing."""
    return F.unix_date(day).cast("bigint") * DAY + minute_of_day(clock)


def _timed(clean: DataFrame) -> DataFrame:
    """Take-offs and landings with a time and another end, and their minute as `at`."""
    kinds = F.col("tipo_de_movimiento").isin(TAKEOFF, LANDING)
    return clean.where(kinds & F.col("origen_destino").isNotNull()).withColumn(
        "at", minute_of(F.col("fecha"), F.col("horaUTC"))
    ).where("at is not null")


def flight_leg_times(clean: DataFrame) -> DataFrame:
    """Each take-off with the minutes to its landing, NULL if none was reported in time.

    The landing is the earliest one 1 to LONGEST_FLIGHT minutes later with the ends
    swapped and the same operator and aircraft; NULL equals NULL. Several take-offs may share
    one. Rows without a date, time or other end are left out; repeats stay.

    Each row joins the others of its route, operator, aircraft and day; a landing before
    noon also joins those of the day before, as one after midnight. So the many rows without an
    operator spread over routes and days, and one shuffle and sort finds all landings. Rows are
    shuffled with a single time each, take-offs with their text and landings with their minute;
    what the comparison needs besides is worked out afterwards.
    """
    takeoff = F.col("tipo_de_movimiento") == TAKEOFF
    here, there = F.col("aeropuerto"), F.col("origen_destino")
    landed = minute_of_day(F.col("horaUTC"))
    landings = (
        F.when(takeoff, F.array(F.lit(None).cast("int")))
        .when(landed >= LONGEST_FLIGHT, F.array(landed))
        .otherwise(F.array(landed, landed + DAY))
    )
    flight = ["fecha", "origin", "destination", "aerolinea_nombre", "aeronave"]
    rows = (
        _timed(clean).withColumn("landing", F.explode(landings))
        .select(
            F.when(F.col("landing") >= DAY, F.date_sub("fecha", 1)).otherwise(F.col("fecha")).alias("fecha"),
            F.when(takeoff, here).otherwise(there).alias("origin"),
            F.when(takeoff, there).otherwise(here).alias("destination"),
            "aerolinea_nombre", "aeronave", F.when(takeoff, F.col("horaUTC")).alias("horaUTC"), "landing",
        )
        .repartition(*flight)
        .withColumn("at", F.coalesce("landing", minute_of_day(F.col("horaUTC"))))
    )
    later = Window.partitionBy(*flight).orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    minutes = F.col("next") - F.col("at")
    return (
        rows.withColumn("next", F.min("landing").over(later)).where("landing is null")
        .select("origin", "destination", "fecha", "horaUTC", "aerolinea_nombre", "aeronave",
                F.when(minutes <= LONGEST_FLIGHT, minutes).alias("minutes"))
    )


_SQL_TIMED = """moves AS (SELECT *, row_number() OVER () AS id,
  date_diff('day', DATE '1970-01-01', fecha) * 1440 + CAST(left("horaUTC", 2) AS INT) * 60
  + CAST(right("horaUTC", 2) AS INT) AS at
FROM clean WHERE fecha IS NOT NULL AND "horaUTC" IS NOT NULL AND origen_destino IS NOT NULL)"""

FLIGHT_LEG_TIMES_SQL = with_clean_flights(
    f""", {_SQL_TIMED}
SELECT t.aeropuerto AS origin, t.origen_destino AS destination, t.fecha, t."horaUTC", t.aerolinea_nombre,
  t.aeronave, CAST(min(l.at) - t.at AS INT) AS minutes
FROM (SELECT * FROM moves WHERE tipo_de_movimiento = 'Despegue') t
LEFT JOIN (SELECT * FROM moves WHERE tipo_de_movimiento = 'Aterrizaje') l
  ON l.aeropuerto = t.origen_destino AND l.origen_destino = t.aeropuerto
  AND l.aerolinea_nombre IS NOT DISTINCT FROM t.aerolinea_nombre AND l.aeronave IS NOT DISTINCT FROM t.aeronave
  AND l.at BETWEEN t.at + 1 AND t.at + 720
GROUP BY t.id, t.at, 1, 2, 3, 4, 5, 6"""
)


def one_stop_connections(clean: DataFrame) -> DataFrame:
    """Airport pairs without a direct scheduled flight that one change of planes joins.

    A connection is a landing at `via` and a take-off from there SHORTEST_WAIT to
    LONGEST_WAIT minutes later. days counts the dates of landings that have one,
    shortest_wait is the fewest minutes between the two.

    Flights come down to their distinct routes and minutes first. Landings and take-offs
    then meet by airport and stretch of LONGEST_WAIT minutes, so even the busiest airport is spread over all of its days.
    Pairs with a direct flight are dropped where they meet, before any match is shuffled. There are at most
    as many as pairs of airports, whatever the number of flights, so each task holds them all.
    """
    regular = clean.where("clase_de_vuelo = 'Regular' and origen_destino is not null")
    links = regular.select(F.col("aeropuerto").alias("origin"), F.col("origen_destino").alias("destination")).distinct()
    direct = links.union(links.select("destination", "origin")).distinct()
    moves = _timed(regular).where("aeropuerto != origen_destino").select(
        "tipo_de_movimiento", F.col("aeropuerto").alias("via"), F.col("origen_destino").alias("other"), "at"
    ).distinct()
    stretch = lambda minute: F.floor(minute / LONGEST_WAIT)
    at = F.col("at")
    landings = moves.where(F.col("tipo_de_movimiento") == LANDING).select(
        "via", F.col("other").alias("origin"), at.alias("landed"), stretch(at).alias("stretch")
    )
    takeoffs = moves.where(F.col("tipo_de_movimiento") == TAKEOFF).select(
        "via", F.col("other").alias("destination"), at.alias("left"),
        F.explode(F.sequence(stretch(at - LONGEST_WAIT), stretch(at - SHORTEST_WAIT))).alias("stretch"),
    )
    wait = F.col("left") - F.col("landed")
    return (
        landings.join(takeoffs, ["via", "stretch"])
        .where(wait.between(SHORTEST_WAIT, LONGEST_WAIT) & (F.col("origin") != F.col("destination")))
        .join(F.broadcast(direct), ["origin", "destination"], "left_anti")
        # One row for each day first; a later count of distinct days would shuffle every match.
        .groupBy("origin", "via", "destination", F.floor(F.col("landed") / DAY).alias("day"))
        .agg(F.min(wait).alias("wait"))
        .groupBy("origin", "via", "destination")
        .agg(F.count("*").alias("days"), F.min("wait").cast("int").alias("shortest_wait"))
    )


ONE_STOP_CONNECTIONS_SQL = with_clean_flights(
    f""", regular AS (SELECT * FROM clean WHERE clase_de_vuelo = 'Regular'), {_SQL_TIMED.replace("FROM clean", "FROM regular")}
SELECT l.origen_destino AS origin, l.aeropuerto AS via, t.origen_destino AS destination,
  count(DISTINCT l.fecha) AS days, CAST(min(t.at - l.at) AS INT) AS shortest_wait
FROM (SELECT * FROM moves WHERE tipo_de_movimiento = 'Aterrizaje') l
JOIN (SELECT * FROM moves WHERE tipo_de_movimiento = 'Despegue') t
  ON l.aeropuerto = t.aeropuerto AND t.at - l.at BETWEEN 60 AND 240
WHERE l.origen_destino <> l.aeropuerto AND t.origen_destino <> t.aeropuerto AND l.origen_destino <> t.origen_destino
  AND NOT EXISTS (SELECT 1 FROM regular d
    WHERE (d.aeropuerto = l.origen_destino AND d.origen_destino = t.origen_destino)
       OR (d.aeropuerto = t.origen_destino AND d.origen_destino = l.origen_destino))
GROUP BY 1, 2, 3"""
)


def earliest_arrivals(legs: DataFrame, origin: str, start: datetime) -> DataFrame:
    """How soon each airport can be reached from `origin` by flights after `start`.

    `legs` is what `flight_leg_times` returns; legs without minutes are ignored. A connection needs
    at least one minute on the ground. Returns aeropuerto, fecha, horaUTC (the earliest
    arrival) and minutes since `start`, without `origin` itself.

    Every round follows the flights out of the airports that the round before reached
    sooner than known, all in one scan and one aggregation to a row for each airport. Waiting is
    always possible, so an airport's earliest arrival is all that later flights depend on.
    """
    checkpoint_root(legs.sparkSession)
    begin = (start - datetime(1970, 1, 1)).days * DAY + start.hour * 60 + start.minute
    left = minute_of(F.col("fecha"), F.col("horaUTC"))
    flights = (
        legs.where(left >= begin).where("minutes is not null")
        .groupBy("origin", "destination", left.alias("left")).agg(F.min(left + F.col("minutes")).alias("landed"))
        .checkpoint()
    )
    # The start counts as a landing one minute earlier.
    news = legs.sparkSession.createDataFrame([(origin, begin - 1)], "aeropuerto string, at bigint")
    known = news.checkpoint()
    while not news.isEmpty():
        arrivals = (
            flights.join(news, F.col("origin") == F.col("aeropuerto")).where("left > at")
            .groupBy(F.col("destination").alias("aeropuerto")).agg(F.min("landed").alias("at"))
        )
        known = (
            known.withColumn("fresh", F.lit(None).cast("bigint"))
            .unionByName(arrivals.select("aeropuerto", F.lit(None).cast("bigint").alias("at"), F.col("at").alias("fresh")))
            .groupBy("aeropuerto").agg(F.min("at").alias("before"), F.min("fresh").alias("fresh"))
            .select("aeropuerto", F.least("before", "fresh").alias("at"),
                    (F.col("before").isNull() | (F.col("fresh") < F.col("before"))).alias("sooner"))
            .checkpoint()
        )
        news, known = known.where("sooner").drop("sooner"), known.drop("sooner")
    at = F.col("at")
    clock = F.concat_ws(":", *[F.lpad(F.floor(x).cast("string"), 2, "0") for x in (at % DAY / 60, at % 60)])
    return known.where(F.col("aeropuerto") != origin).select(
        "aeropuerto", F.date_from_unix_date(F.floor(at / DAY).cast("int")).alias("fecha"),
        clock.alias("horaUTC"), (at - begin).alias("minutes"),
    )


def reporting_gaps(clean: DataFrame) -> DataFrame:
    """Unbroken runs of days without any movement at an airport, up to the latest day of all.

    ongoing marks the runs that reach that day. Days before an airport's first movement
    don't count. Movements come down to one row for each airport and day before the window.
    """
    days = clean.where("fecha is not null").select("aeropuerto", "fecha").distinct()
    latest = clean.select(F.max("fecha")).scalar()
    following = F.lead("fecha").over(Window.partitionBy("aeropuerto").orderBy("fecha"))
    return (
        days.select("aeropuerto", F.date_add("fecha", 1).alias("gap_start"), following.alias("next"))
        .select("aeropuerto", "gap_start", F.coalesce(F.date_sub("next", 1), latest).alias("gap_end"),
                F.col("next").isNull().alias("ongoing"))
        .where("gap_start <= gap_end")
        .select("aeropuerto", "gap_start", "gap_end",
                (F.date_diff("gap_end", "gap_start") + 1).alias("days"), "ongoing")
    )


REPORTING_GAPS_SQL = with_clean_flights(
    """, span AS (SELECT aeropuerto, min(fecha) AS first, (SELECT max(fecha) FROM clean) AS latest
  FROM clean WHERE fecha IS NOT NULL GROUP BY 1),
silent AS (SELECT s.aeropuerto, s.latest, CAST(d AS DATE) AS day
  FROM span s, unnest(generate_series(s.first, s.latest, INTERVAL 1 DAY)) u(d)
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.aeropuerto = s.aeropuerto AND c.fecha = CAST(d AS DATE))),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY aeropuerto ORDER BY day) AS INT) AS run FROM silent)
SELECT aeropuerto, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS days,
  max(day) = any_value(latest) AS ongoing
FROM runs GROUP BY aeropuerto, run"""
)
