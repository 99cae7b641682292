"""Date expressions: tolerant parsing, calendar parts, month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December.
MONTHS_PT = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
             "Setembro", "Outubro", "Novembro", "Dezembro")


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; empty, other forms or impossible dates give null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_flexible_date(text: Column) -> Column:
    """Dates written dotted (``20.150.112`` is 2015-01-12), ISO, or as 8 plain digits.

    Digits and dots holding exactly 8 digits lose the dots and read as
    ``yyyyMMdd``; ``yyyy-MM-dd`` reads as such; anything else is null, as are
    impossible calendar dates.  Surrounding spaces are ignored.
    """
    t = F.trim(text)
    digits = F.regexp_replace(t, r"\.", "")
    dotted = t.rlike(r"^[0-9.]+$") & (F.length(digits) == 8) & digits.rlike(r"^[0-9]{8}$")
    return (F.when(dotted, F.try_to_date(digits, "yyyyMMdd"))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")))


def parse_day_month_year(text: Column) -> Column:
    """``dd/MM/yyyy`` (one or two digit day and month) to a date; invalid gives null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))


def week_monday_first(d: Column) -> Column:
    """Week of the year with Monday first; days before the first Monday are week 0."""
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def month_name_pt(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS_PT]), F.month(d))


def month_name_en(d: Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(d, "MMMM")


def decade_of(year: Column) -> Column:
    """The year rounded down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def as_timestamp_ntz(d: Column) -> Column:
    """A date as a timestamp without time zone at 00:00:00."""
    return d.cast("timestamp_ntz")
