"""Lenient cell parsing on hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from reconcilia.functions.parsing import fold_text, parse_date, parse_flag, parse_int, path_encode, trim_spaces


def _one(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_date(spark):
    values = ["2024-1-5", " 2024-01-05 ", "2024", "2024-3", "2024-01-01T08:00", "2024-01-01 00:00:00",
              "2024-02-30", "05/01/2024", "-2024-01-01", "+2024-01-01", "n/a", "", None, "2024-01-01x"]
    got = _one(spark, parse_date, values)
    assert got[:6] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 1), dt.date(2024, 3, 1),
                       dt.date(2024, 1, 1), dt.date(2024, 1, 1)]
    assert got[6:] == [None] * 8


def test_spreadsheet_serial_is_a_year(spark):
    df = spark.createDataFrame([("45296",)], "v string")
    assert df.select(F.year(parse_date("v"))).first()[0] == 45296


def test_parse_int(spark):
    values = ["15", " 15 ", "15.0", "15.9", "-2", "-0.5", "+7", "1e2", "x", "", None, "3000000000", "15.", ".5"]
    assert _one(spark, parse_int, values) == [15, 15, 15, 15, -2, 0, 7, None, None, None, None, None, None, None]


def test_parse_flag(spark):
    values = ["true", "TRUE", " 1 ", "yes", "t", "Y", "0", "false", "No", "f", "Activo", "", None]
    assert _one(spark, parse_flag, values) == [True] * 6 + [False] * 4 + [None] * 3


def test_trim_spaces_keeps_tabs_and_case(spark):
    values = ["  a@b.c ", "\ta@b.c", "A@b.c"]
    assert _one(spark, trim_spaces, values) == ["a@b.c", "\ta@b.c", "A@b.c"]


def test_fold_text_drops_unicode_white_space(spark):
    values = [" Kiwi\t", " MANGO "]
    assert _one(spark, fold_text, values) == ["kiwi", "mango"]


def test_path_encode(spark):
    values = ["Passion Fruit", " Kiwi", "Açaí", "a*b~c+d/é"]
    assert _one(spark, path_encode, values) == ["Passion%20Fruit", "%20Kiwi", "A%C3%A7a%C3%AD", "a%2Ab~c%2Bd%2F%C3%A9"]
