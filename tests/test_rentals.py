"""Rental records and double bookings on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakeshore.plans import rentals


def log(spark, rows):
    return spark.createDataFrame(
        [(i, a, ah, b, bh, 7, 1, Decimal(9), 1, car, 1) for i, car, a, ah, b, bh in rows],
        "idLocacao long, dataLocacao string, horaLocacao string, dataEntrega string, horaEntrega string, kmCarro long, "
        "qtdDiaria int, vlrDiaria decimal(18,2), idCliente long, idCarro long, idVendedor long")


def test_records_keep_times_mileage_and_unreadable_dates(spark):
    row = (1, 5, "20.150.112", "9:05", "", None)
    got = rentals.rental_records(log(spark, [row, row])).collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2015, 1, 12), "9:05", None, None, 7, 1, Decimal(9), 1, 5, 1)]


def test_double_bookings_match_comparing_all_pairs(spark):
    day = "2020-01-0{}".format
    rows = [(1, 5, day(1), "9:00", day(4), "10:00"), (2, 5, day(4), "9:30", day(4), "18:00"),
            (3, 5, day(4), "10:00", day(5), "8:00"), (4, 5, day(1), "9:00", day(2), "7:00"),
            (5, 6, day(1), "9:00", day(9), "9:00"), (6, 5, day(3), "9:00", day(2), "9:00"), (7, 5, day(1), "", day(9), "9:00"),
            (8, 5, day(1), None, day(9), "9:00"), (9, 5, day(5), "8:00", day(6), "8:00")]
    read = lambda d, h: dt.datetime.strptime(f"{d} {h}", "%Y-%m-%d %H:%M")
    periods = [(i, car, read(a, ah), read(b, bh)) for i, car, a, ah, b, bh in rows if ah]
    expected = sorted(
        (car, i, j, max(a, c), min(b, d), int((min(b, d) - max(a, c)).total_seconds()) // 60)
        for i, car, a, b in periods for j, other, c, d in periods
        if i < j and car == other and a < b and c < d and a < d and c < b)
    assert sorted(map(tuple, rentals.rental_double_bookings(log(spark, rows)).collect())) == expected
    assert len(expected) == 3
