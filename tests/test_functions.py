"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeshore.functions.dates import (parse_day_month_year, parse_flexible_date, parse_iso_date,
                                       week_monday_first)
from lakeshore.functions.numbers import exact_mean, exact_ratio, whole_number
from lakeshore.functions.text import (alnum_key, fold_portuguese_upper, stopword_key, strip_py,
                                      word_tokens)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_flexible_dates(spark):
    values = ["20.150.112", "2015-01-12", "20150112", " 20.150.112 ", "", None, "2024-02-30",
              "2.015.011.2", "12/01/2015", "20.15.01.12"]
    got = [r[0] for r in one_column(spark, values).select(parse_flexible_date(F.col("v"))).collect()]
    jan12 = dt.date(2015, 1, 12)
    assert got == [jan12, jan12, jan12, jan12, None, None, None, jan12, None, jan12]


def test_iso_and_day_month_year_dates(spark):
    iso = [r[0] for r in one_column(spark, ["1987-05-01", "", "1987-5-1", None, "1987-13-01"])
           .select(parse_iso_date(F.col("v"))).collect()]
    assert iso == [dt.date(1987, 5, 1), None, None, None, None]
    dmy = [r[0] for r in one_column(spark, ["03/02/1996", "3/2/1996", "31/02/1996", "x"])
           .select(parse_day_month_year(F.col("v"))).collect()]
    assert dmy == [dt.date(1996, 2, 3), dt.date(1996, 2, 3), None, None]


def test_week_with_monday_first(spark):
    days = [dt.date(2021, 1, 3), dt.date(2021, 1, 4), dt.date(2024, 12, 31), dt.date(2018, 1, 1)]
    got = [r[0] for r in one_column(spark, days, "date").select(week_monday_first(F.col("v"))).collect()]
    assert got == [int(d.strftime("%W")) for d in days] == [0, 1, 53, 1]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0)],
        "s decimal(38,2), n long")
    got = [r[0] for r in df.select(exact_mean(F.col("s"), F.col("n"), 2, 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("3.33"), None]


def test_exact_ratio(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(exact_ratio(F.col("a") * 100, F.col("b"), 2)).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), None, Decimal("66.67")]


def test_whole_numbers(spark):
    got = [r[0] for r in one_column(spark, ["95.0", "95", " 7 ", "95.5", "\\N", "", None, "1e2"])
           .select(whole_number(F.col("v"))).collect()]
    assert got == [95, 95, 7, None, None, None, None, 100]


def test_title_keys(spark):
    titles = ["The Red Door!", "red door", "A Bela e a Fera", "Maça", "", None, "Theatre: An Ode",
              "  -- ! ", "Ópera of the Dead"]
    rows = one_column(spark, titles).select(stopword_key(F.col("v")), alnum_key(F.col("v"))).collect()
    stop = [r[0] for r in rows]
    simple = [r[1] for r in rows]
    assert stop[0] == stop[1] == "reddoor"
    assert stop[2] == "belaefera"
    assert stop[3] == "maça"
    assert stop[4] is None and stop[5] is None and stop[7] is None
    assert stop[6] == "theatreode"
    assert stop[8] == "óperaofdead"
    assert simple[0] == "thereddoor" and simple[3] == "maa" and simple[4] is None


def test_accent_folding_and_strip(spark):
    rows = one_column(spark, ["ágata", "Érico Veríssimo", "çeu", "\tpadded \t"]).select(
        fold_portuguese_upper(F.col("v")), strip_py(F.col("v"))).collect()
    assert [r[0] for r in rows][:3] == ["AGATA", "ERICO VERISSIMO", "CEU"]
    assert rows[3][1] == "padded"


def test_word_tokens(spark):
    text = "<p>Olá, [mundo](http://x.y)</p> 2024 café\n<b>Ação</b>  tab\there é-fim"
    got = one_column(spark, [text, None]).select(word_tokens(F.col("v"))).collect()
    assert got[0][0] == ["olá", "mundo", "café", "ação", "tab\there", "éfim"]
    assert got[1][0] is None
