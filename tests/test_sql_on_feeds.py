"""SQL statements over the clean feeds by name."""

from __future__ import annotations

from feedworks import jobs
from feedworks.plans.cleaning import CLEAN_AIRPORTS_SQL, CLEAN_FLIGHTS_SQL
from tests.conftest import assert_same_rows, duck


def test_statements_see_the_newest_delivery(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        con = duck(folder)
        con.execute(f"CREATE VIEW temp_flights AS {CLEAN_FLIGHTS_SQL}")
        con.execute(f"CREATE VIEW temp_aeropuertos AS {CLEAN_AIRPORTS_SQL}")
        want = con.execute(
            "SELECT clase_de_vuelo, aeropuerto IN (SELECT aeropuerto FROM temp_aeropuertos WHERE condicion = 'PUBLICO'), "
            "count(*), sum(pasajeros) FROM temp_flights GROUP BY 1, 2"
        ).fetchall()
        assert_same_rows(jobs.flight_class_by_aerodrome(spark, folder).collect(), want)
        (rows,) = jobs.query_clean_flights(spark, folder, "SELECT count(*) FROM temp_flights").first()
        assert rows == sum(r[2] for r in want)
