"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake import functions as fn


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_product_code(spark):
    df = one_col(spark, ["wild12-серый", "WILD12", "x-wild7", "abc", None, "wild1000105"])
    got = [r[0] for r in df.select(fn.product_code("v")).collect()]
    assert got == ["wild12", None, "wild7", None, None, "wild1000105"]


def test_duration_minutes_counts_missing_parts_as_zero(spark):
    df = spark.createDataFrame([((1, 2, 3),), ((None, 1, None),), (None,)],
                               "d struct<days:int, hours:int, mins:int>")
    assert [r[0] for r in df.select(fn.duration_minutes("d")).collect()] == [1563, 60, 0]


def test_month_label_and_chronological_order(spark):
    df = one_col(spark, [dt.date(2025, 3, 4), dt.date(2024, 12, 31)], "date")
    labels = [r[0] for r in df.select(fn.month_label("v")).collect()]
    assert labels == ["03-2025", "12-2024"]
    lab = one_col(spark, ["12-2024", "01-2025"])
    assert [r[0] for r in lab.select(fn.month_label_order("v")).collect()] == [202412, 202501]


def test_account_key_upper_cases_cyrillic(spark):
    df = one_col(spark, ["кедр", "Кедр", "Polar Shop"])
    assert [r[0] for r in df.select(fn.account_key("v")).collect()] == ["КЕДР", "КЕДР", "POLAR SHOP"]


def test_credit_deduction_words(spark):
    df = one_col(spark, ["ПОГАШЕНИЕ ЗАЙМА", "Оплата по заем-договору", "Удержание кредита", "Заём", None, "Штраф"])
    assert [r[0] for r in df.select(fn.is_credit_deduction("v")).collect()] == [True, False, True, True, False, False]


def test_parse_local_time_keeps_wall_clock(spark):
    df = one_col(spark, ["2025-06-28T13:24:31Z", "2025-06-03T01:07:02+03:00", "2025-11-29T16:18:55",
                         "", "0001-01-01T00:00:00", "junk", None])
    got = [r[0] for r in df.select(fn.parse_local_time("v")).collect()]
    assert got[:3] == [dt.datetime(2025, 6, 28, 13, 24, 31), dt.datetime(2025, 6, 3, 1, 7, 2),
                       dt.datetime(2025, 11, 29, 16, 18, 55)]
    assert got[3:] == [None, None, None, None]
    dates = [r[0] for r in df.select(fn.parse_local_date("v")).collect()]
    assert dates[1] == dt.date(2025, 6, 3)


def test_parse_number_and_decimal(spark):
    df = one_col(spark, ["1000,5", "999.99", "-5000", "текст", None, "NaN"])
    assert [r[0] for r in df.select(fn.parse_number("v")).collect()] == [1000.5, 999.99, -5000.0, None, None, None]
    dec = [r[0] for r in df.select(fn.parse_decimal("v", 9, 2)).collect()]
    assert dec[:3] == [Decimal("1000.50"), Decimal("999.99"), Decimal("-5000.00")]


def test_parse_strict_int(spark):
    df = one_col(spark, ["20", " 7 ", "20.5", "без НДС", "", None, "-3"])
    assert [r[0] for r in df.select(fn.parse_strict_int("v")).collect()] == [20, 7, None, None, None, None, -3]


def test_to_money_rounds_half_away_and_drops_nan(spark):
    df = one_col(spark, [1.005, 2.5, -2.675, float("nan"), None], "double")
    got = [r[0] for r in df.select(fn.to_money("v")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.50"), Decimal("-2.68"), None, None]
    assert df.select(F.round(F.lit(Decimal("2.5")), 0)).first()[0] == Decimal("3")


def test_settlement_week_start():
    # Sunday: the week ending that day; Monday: the week ending yesterday.
    assert fn.settlement_week_start(dt.date(2025, 12, 28)) == dt.date(2025, 12, 22)
    assert fn.settlement_week_start(dt.date(2025, 12, 29)) == dt.date(2025, 12, 22)
    assert fn.settlement_week_start(dt.date(2025, 12, 29), 1) == dt.date(2025, 12, 15)


def test_month_periods_cut_the_open_month():
    periods = fn.month_periods(dt.date(2024, 3, 1), 3)
    assert periods == [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                       (dt.date(2024, 3, 1), dt.date(2024, 2, 29))]
    assert fn.month_periods(dt.date(2025, 1, 1), 1) == [(dt.date(2025, 1, 1), dt.date(2024, 12, 31))]
