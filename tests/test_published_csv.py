"""Files as their publishers write them: original headers, dots in names, doubled quotes."""

from __future__ import annotations

import datetime as dt

import pytest

from feedworks import jobs
from feedworks.functions import parse_time
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import AIRPORT_HEADERS, MissingHeaders


def _file(folder, name, *lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


FLIGHT_HEADER = (
    "Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;Tipo de Movimiento;"
    "Aeropuerto;Origen / Destino;Aerolinea Nombre;Aeronave;Pasajeros"
)


def test_published_flights_fill_both_tables(spark, tmp_path):
    first = _file(
        tmp_path, "a.csv", FLIGHT_HEADER,
        '02/01/2021;09:05;Regular;Doméstico;Despegue;EZE;COR;"A ""B""; \\C";B-737;12.7',
        "03/01/2021;10:00;Regular;Internacional;Despegue;EZE;MIA;X;Y;5",
    )
    second = _file(tmp_path, "b.csv", FLIGHT_HEADER, ";24:00;Regular;Domestico;Aterrizaje;COR;;;;")
    airports = _file(
        tmp_path, "c.csv", ";".join(AIRPORT_HEADERS),
        ";".join("1.5" if h in ("elev", "distancia_ref") else h.upper() for h in AIRPORT_HEADERS),
    )
    loaded = jobs.load_published_flights(
        spark, {"flights_2021": first, "flights_2022": second, "airports": airports}
    )
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted([
        (dt.date(2021, 1, 2), "09:05", "Regular", "Doméstico", "Despegue", "EZE", "COR", 'A "B"; \\C', "B-737", 12),
        (None, None, "Regular", "Domestico", "Aterrizaje", "COR", None, None, None, 0),
    ], key=repr)
    row = spark.table(wh.AIRPORTS_TABLE).first()
    assert (row.aeropuerto, row.oac, row.elev) == ("LOCAL", "OACI", 1.5)
    with pytest.raises(MissingHeaders):
        jobs.load_published_flights(
            spark, {"flights_2021": airports, "flights_2022": second, "airports": airports}
        )
    assert spark.table(wh.FLIGHTS_TABLE).count() == 2


def test_published_rentals_with_dotted_headers(spark, tmp_path):
    rentals = _file(
        tmp_path, "r.csv",
        "fuelType,rating,renterTripsTaken,reviewCount,location.city,location.country,location.latitude,"
        "location.longitude,location.state,owner.id,rate.daily,vehicle.make,vehicle.model,vehicle.type,vehicle.year",
        'ELECTRIC,4.5,3,2,"Nome, East",US,64.5,-165.4,AK,7,135,Tesla,Model X,suv,2019',
        "GASOLINE,4.5,3,2,Waco,US,31.5,-97.1,TX,7,35,Ford,Focus,car,2012",
    )
    states = _file(
        tmp_path, "s.csv",
        "Official Name State;Iso 3166-3 Area Code;United States Postal Service state abbreviation", "Alaska;USA;AK",
    )
    loaded = jobs.load_published_rentals(spark, rentals, states)
    assert [tuple(r) for r in loaded.collect()] == [
        ("electric", 450, 3, 2, "Nome, East", "Alaska", 7, 135, "Tesla", "Model X", 2019)
    ]


def test_a_time_followed_by_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("09:05\n",), ("09:05",)], "t string")
    assert [r[0] for r in rows.select(parse_time("t")).collect()] == [None, "09:05"]
