"""Cleaners on small hand-built feeds, including odd rows, and a CSV round trip.

All feed values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from feedworks.plans.cleaning import (
    ANALYTICS_COLUMNS,
    clean_airports,
    clean_both_periods,
    clean_flights,
    clean_rentals,
    clean_states,
    rental_analytics,
)
from feedworks.sources.feeds import FLIGHT_HEADERS, MissingHeaders, read_feed

FLIGHT_SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_HEADERS)

PERIOD_A = [
    ("01/02/2021", "09:05", "Regular", "Domestico", "Despegue", "AAA", "BBB", "Sur Air", "J1", "120"),
    ("15/06/2021", "23:59", "Regular", "Doméstico", "Aterrizaje", "BBB", "AAA", "Sur Air", "J1", None),
    ("sin fecha", "xx", "Privado", "Domestico", "Despegue", "CCC", "AAA", None, "P2", "n/a"),
    ("02/02/2021", "10:00", "Regular", "Internacional", "Despegue", "AAA", "ZZZ", "Sur Air", "J1", "200"),
    ("03/02/2021", "10:00", "Regular", "DOMESTICO", "Despegue", "AAA", "BBB", "Sur Air", "J1", "50"),
    ("04/02/2021", "10:00", "Regular", None, "Despegue", "AAA", "BBB", "Sur Air", "J1", "60"),
    ("05/02/2021", "10:00", "Regular", "Domestico ", "Despegue", "AAA", "BBB", "Sur Air", "J1", "60"),
    # Decomposed accent (e + combining acute): not an accepted spelling.
    ("06/02/2021", "10:00", "Regular", "Dome\u0301stico", "Despegue", "AAA", "BBB", "Sur Air", "J1", "60"),
]
# Second period: other column order, an extra column, and a repeat of a first-period row.
PERIOD_B_COLUMNS = ["pasajeros", "calidad_del_dato", *FLIGHT_HEADERS[:-1]]
PERIOD_B = [
    ("120", "DEFINITIVO", "01/02/2021", "09:05", "Regular", "Domestico", "Despegue", "AAA", "BBB", "Sur Air", "J1"),
    ("12.7", "PROVISORIO", "30/06/2022", "00:00", "Regular", "Doméstico", "Despegue", "AAA", "CCC", "Norte Air", "J2"),
    ("99999999999", "PROVISORIO", "31/02/2022", "24:00", "Regular", "Domestico", "despegue", "AAA", "CCC", "0", "J2"),
]


def test_flights_golden(spark):
    a = spark.createDataFrame(PERIOD_A, FLIGHT_SCHEMA)
    b = spark.createDataFrame(PERIOD_B, ", ".join(f"{c} string" for c in PERIOD_B_COLUMNS))
    rows = [tuple(r) for r in clean_both_periods(a, b).collect()]
    expected = [
        (dt.date(2021, 2, 1), "09:05", "Regular", "Domestico", "Despegue", "AAA", "BBB", "Sur Air", "J1", 120),
        (dt.date(2021, 6, 15), "23:59", "Regular", "Doméstico", "Aterrizaje", "BBB", "AAA", "Sur Air", "J1", 0),
        (None, None, "Privado", "Domestico", "Despegue", "CCC", "AAA", None, "P2", 0),
        (dt.date(2021, 2, 1), "09:05", "Regular", "Domestico", "Despegue", "AAA", "BBB", "Sur Air", "J1", 120),
        (dt.date(2022, 6, 30), "00:00", "Regular", "Doméstico", "Despegue", "AAA", "CCC", "Norte Air", "J2", 12),
        (None, None, "Regular", "Domestico", "despegue", "AAA", "CCC", "0", "J2", 0),
    ]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_flights_missing_header_raises(spark):
    df = spark.createDataFrame(PERIOD_A, FLIGHT_SCHEMA).drop("pasajeros")
    with pytest.raises(MissingHeaders):
        clean_flights(df)


def test_flights_empty_feed_is_typed(spark):
    out = clean_flights(spark.createDataFrame([], FLIGHT_SCHEMA))
    assert out.count() == 0
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "date", "string", "string", "string", "string", "string", "string", "string", "string", "int"
    ]


AIRPORT_COLUMNS_RAW = (
    "local oaci iata tipo denominacion coordenadas latitud longitud elev uom_elev ref "
    "distancia_ref direccion_ref condicion control region fir uso trafico sna concesionado "
    "provincia inhab"
).split()


def test_airports_golden(spark):
    rows = [
        ("AAA", "SAAA", "AA1", "Aeródromo", "Alfa", "34°S 58°W", "-34.50", "-58.40", "6.5", "Metros",
         "Villa A", "2.25", "NE", "PUBLICO", "C1", "R1", "SAEF", "CIVIL", "Nacional", "SI", "NO", "Norte", "NO"),
        ("BBB", None, None, "Helipuerto", "Beta", None, None, None, None, "Metros", "Villa B", None,
         None, "PRIVADO", "C0", "R2", "SAEF", "CIVIL", "Nacional", "NO", "NO", "Sur", "NO"),
        ("CCC", "SACC", None, "Aeródromo", "Gama", None, None, None, "1,5", "Metros", "Villa C", "NaN",
         "S", "PUBLICO", "C0", "R2", "SAEF", "CIVIL", "Nacional", "NO", "SI", "Sur", "SI"),
        ("CCC", "SACC", None, "Aeródromo", "GAMA", None, None, None, None, "Metros", "Villa C", "lejos",
         "S", "PUBLICO", "C0", "R2", "SAEF", "CIVIL", "Nacional", "NO", "SI", "Sur", "SI"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in AIRPORT_COLUMNS_RAW))
    out = clean_airports(raw)
    assert len(out.columns) == 21 and out.columns[:2] == ["aeropuerto", "oac"]
    got = {(r.aeropuerto, r.denominacion): r for r in out.collect()}
    assert len(got) == 4
    assert got[("AAA", "Alfa")].elev == pytest.approx(6.5)
    assert got[("AAA", "Alfa")].distancia_ref == pytest.approx(2.25)
    assert got[("AAA", "Alfa")].latitud == "-34.50"
    assert got[("BBB", "Beta")].elev is None and got[("BBB", "Beta")].distancia_ref == 0.0
    assert got[("CCC", "Gama")].elev is None and got[("CCC", "Gama")].distancia_ref == 0.0
    assert got[("CCC", "GAMA")].distancia_ref == 0.0


RENTAL_COLUMNS_RAW = (
    "fuel_type rating renter_trips_taken review_count location_city location_country "
    "location_latitude location_longitude location_state owner_id rate_daily vehicle_make "
    "vehicle_model vehicle_type vehicle_year"
).split()


def _rentals(spark):
    rows = [
        ("ELECTRIC", "4.35", "13", "12", "Port A, East", "US", "47.1", "-122.5", "WA", "1", "135.9", "Volta", "V1", "car", "2019"),
        (None, "n/a", None, "3", "Bay B", "US", None, None, "WA", "2", "40", "Orbe", "O2", "suv", "2015"),
        ("GASOLINE", None, "1", "0", "Bay B", "US", None, None, "WA", "3", "50", "Orbe", "O2", "suv", "2016"),
        ("GASOLINE", "5.0", "9", "8", "Fort C", "US", None, None, "TX", "4", "60", "Orbe", "O3", "car", "2017"),
        ("GASOLINE", "5.0", "9", "8", "Fort C", "US", None, None, None, "5", "60", "Orbe", "O3", "car", "2017"),
        ("Hybrid", "5.0", "2", "1", "Isla D", "US", None, None, "PR", "6", "70", "Luma", "L1", "car", "2020"),
        (" DIESEL", "4.5", "4", "4", "Fort C", "US", None, None, "tx", "7", "$80", "Luma", "L2", "van", "19"),
        ("DIESEL", "3", "5", "2", "Twin E", "US", None, None, "DD", "8", "90", "Luma", "L3", "truck", "2018"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RENTAL_COLUMNS_RAW))


def _states(spark):
    rows = [
        ("Washington", "USA", "WA"),
        ("Texas", "USA", "TX"),
        ("Puerto Rico", "PRI", "PR"),
        ("Double One", "USA", "DD"),
        ("Double Two", "USA", "DD"),
        ("No Code", "USA", None),
        ("No Country", None, "NC"),
    ]
    return spark.createDataFrame(
        rows, "official_name_state string, iso_3166_3_area_code string, usps_state_abbreviation string"
    )


def test_rental_analytics_golden(spark):
    out = rental_analytics(_rentals(spark), _states(spark))
    assert out.columns == list(ANALYTICS_COLUMNS)
    rows = sorted([tuple(r) for r in out.collect()], key=repr)
    expected = sorted([
        ("electric", 434, 13, 12, "Port A, East", "Washington", 1, 135, "Volta", "V1", 2019),
        (None, None, None, 3, "Bay B", "Washington", 2, 40, "Orbe", "O2", 2015),
        ("hybrid", 500, 2, 1, "Isla D", None, 6, 70, "Luma", "L1", 2020),
        (" diesel", 450, 4, 4, "Fort C", None, 7, None, "Luma", "L2", 19),
        ("diesel", 300, 5, 2, "Twin E", "Double One", 8, 90, "Luma", "L3", 2018),
        ("diesel", 300, 5, 2, "Twin E", "Double Two", 8, 90, "Luma", "L3", 2018),
    ], key=repr)
    assert rows == expected


def test_rentals_extras_microdegrees(spark):
    out = clean_rentals(_rentals(spark), extras=True)
    first = out.where("owner_id = 1").first()
    assert first.latitude == "47.1" and first.latitude_int == 47100000
    assert first.longitude_int == -122500000 and first.type == "car"


def test_states_extras(spark):
    raw = _states(spark).selectExpr(
        "'1.0, 2.0' AS geo_point", "'{}' AS geo_shape", "'2022' AS year", "*"
    )
    out = clean_states(raw, extras=True)
    assert out.columns == ["geo_point", "geo_shape", "Year", "state_name", "country", "state_code"]
    assert sorted(r.state_code for r in out.collect()) == ["DD", "DD", "WA"]


def test_csv_round_trip(spark, tmp_path):
    path = tmp_path / "flights.csv"
    header = ";".join(FLIGHT_HEADERS)
    lines = [header] + [";".join("" if v is None else v for v in row) for row in PERIOD_A]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    raw = read_feed(spark, str(path), fmt="csv", sep=";")
    assert raw.columns == list(FLIGHT_HEADERS)
    assert clean_flights(raw).count() == 3
