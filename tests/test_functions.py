"""Column expressions on single values, including junk."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import dates, numbers, text


def values(spark, expr, inputs, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_capitalize(spark):
    assert values(spark, text.capitalize, ["mary ANN", "Late_Hours", "o'neil", "", None, "élan"]) == [
        "Mary ann", "Late_hours", "O'neil", "", None, "Élan"]


def test_title_case_keeps_other_characters(spark):
    assert values(spark, text.title_case, ["o'neil-x 3rd", " SUPER STORE ", None, "mall kiosk"]) == [
        "O'Neil-X 3Rd", " Super Store ", None, "Mall Kiosk"]


def test_format_phone(spark):
    # Made-up phone numbers for the test.
    got = values(spark, text.format_phone, ["+441234567890", "441234567890", "0123 456789", "+4412345678901",
                                            "441234567890\n", None])
    assert got == ["+44 (123) 456 7890", "+44 (123) 456 7890", "0123 456789", "+4412345678901",
                   "441234567890\n", None]


def test_ascii_digit_flag(spark):
    # Made-up card numbers for the test.
    assert values(spark, text.is_ascii_digits, ["0000111122223333", "0000-1111", "??123", "", None, "١٢٣"]) == [
        True, False, False, False, False, False]


def test_coerce_number(spark):
    assert values(spark, numbers.coerce_number, ["-1.5e2", "J78", "12d", "N/A", " 34 ", "3.7", "NaN", "inf", None]) == [
        -150.0, None, None, None, 34.0, 3.7, None, None, None]


def test_parse_price(spark):
    from decimal import Decimal
    assert values(spark, numbers.parse_price, ["£39.99", "£1,200", "free", "£12.345", "£5", None]) == [
        Decimal("39.99"), None, None, Decimal("12.35"), Decimal("5.00"), None]


@pytest.mark.parametrize("raw,kg", [("1.6kg", 1.6), ("590g", 0.59), ("250", 0.25), ("100ml", 0.1), ("77g .", 0.077),
                                    (None, None), ("12 x 100g", 12.1), ("16oz", 0.016), ("A1G2", 0.012),
                                    ("5k", None), ("n/a", None), ("0.52 KG", 0.52)])
def test_weight_rule(spark, raw, kg):
    got = values(spark, numbers.weight_to_kg, [raw])[0]
    assert got == pytest.approx(kg) if kg is not None else got is None


@pytest.mark.parametrize("raw,kg", [("12 x 100g", 1.2), ("16oz", 0.45359237), ("A1G2", None), ("500", 0.5),
                                    ("2l", 2.0), ("1lb", 0.45359237)])
def test_weight_unit_aware(spark, raw, kg):
    got = values(spark, numbers.weight_to_kg_unit_aware, [raw])[0]
    assert got == pytest.approx(kg) if kg is not None else got is None


def test_mixed_dates(spark):
    got = values(spark, dates.parse_mixed_dates,
                 ["1990-03-07", "1990/03/07", "1990 March 07", "March 1990 07", "03/07/1990", "07 march 1990",
                  "junk", None])
    assert got[:6] == [dt.date(1990, 3, 7)] * 6
    assert got[6:] == [None, None]


def test_expiry(spark):
    assert values(spark, dates.parse_expiry, ["09/26", "01/68", "01/69", "13/26", "9/26", None]) == [
        dt.date(2026, 9, 1), dt.date(2068, 1, 1), dt.date(1969, 1, 1), None, None, None]


def test_inferred_dates_enforce_first_format(spark):
    df = spark.createDataFrame([(1, None), (2, "1990-03-07"), (3, "1990/03/08"), (4, "1990-03-09")],
                               "seq int, d string")
    got = [r.d for r in dates.parse_inferred_dates(df, "d", ["seq"]).orderBy("seq").collect()]
    assert got == [None, dt.date(1990, 3, 7), None, dt.date(1990, 3, 9)]


def test_inferred_dates_fall_back_when_first_fits_none(spark):
    df = spark.createDataFrame([(1, "soon"), (2, "1990/03/08"), (3, "1990-03-09")], "seq int, d string")
    got = [r.d for r in dates.parse_inferred_dates(df, "d", ["seq"]).orderBy("seq").collect()]
    assert got == [None, dt.date(1990, 3, 8), dt.date(1990, 3, 9)]


def test_assemble_timestamp(spark):
    df = spark.createDataFrame([(2021, 2, 3, "01:02:03.5"), (2021, 2, 30, "01:02:03"), (2021, 2, 3, "1:2:3")],
                               "y int, m int, d int, t string")
    got = [r[0] for r in df.select(dates.assemble_timestamp("y", "m", "d", "t")).collect()]
    assert got == [dt.datetime(2021, 2, 3, 1, 2, 3, 500000), None, None]


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
                                (dt.date(1990, 5, 5), dt.date(2020, 5, 5))], "b date, j date")
    assert [r[0] for r in df.select(dates.completed_years("b", "j")).collect()] == [0, 1, 30]
