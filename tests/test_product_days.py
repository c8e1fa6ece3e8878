"""Product results, their rollup and moved settlement lines on small tables with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from sellerlake.plans import pnl, settlements
from sellerlake.schemas import SETTLEMENT_SCHEMA

DAY = dt.date(2025, 12, 20)
D = Decimal


@pytest.fixture
def shop(spark):
    """One product of Кедр with two sales, an order, an ad charge and a net profit; one of the test account."""
    noon = dt.datetime(2025, 12, 21, 12)

    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    return SimpleNamespace(
        order_lines=table("srid string, nm_id long, date date, last_change_date timestamp, price_with_disc decimal(12,2)",
                          ("o1", 1, DAY, noon, D(999)), ("o1", 1, DAY, noon + dt.timedelta(days=1), D(300)), ("o2", 2, DAY, noon, D(50))),
        sale_records=table("sale_id string, srid string, nm_id long, date date, price_with_disc decimal(12,2), is_realization boolean",
                           ("S1", "a", 1, DAY, D(200), True), ("S1", "a", 1, DAY, D(200), True), ("S2", "b", 1, DAY, D(301), True),
                           ("R1", "a", 1, DAY, D(200), False)),
        articles=table("nm_id long, account string, local_vendor_code string, subject_name string",
                       (1, "Кедр", "c1", "soap"), (2, "0", "c2", "soap"), (3, "кедр", "c3", None)),
        cost_prices=table("local_vendor_code string, date date, purchase_price decimal(12,2)", ("c1", DAY, D(100)), ("c1", DAY, D(90))),
        tariffs=table("subject_name string, date_from date, fbs_individual_conditions string",
                      ("soap", dt.date(2025, 1, 1), "20"), ("soap", dt.date(2025, 10, 1), "10,5")),
        net_profits=table("nm_id long, date date, net_profit decimal(12,2), sum_net_profit decimal(12,2)", (3, DAY, D(1), D("17.50"))),
        campaigns=table("advert_id long, account string, listing string, status int, type int, nm_id long, fetched_at timestamp",
                        (7, "кедр", "unified", 9, 8, 1, noon)),
        ad_spend=table("advert_id long, date date, payment_type string, upd_sum decimal(12,2)",
                       (7, DAY, "Баланс", D("30.25")), (7, DAY, "Бонусы", D(5))))


def test_product_days_use_the_tariff_for_orders_and_sales(shop):
    rows = {r.nm_id: r for r in pnl.product_days(shop).collect()}
    assert set(rows) == {1, 3}
    # Orders: 300 - 16.5 % - 100 = 150.5, rounded up.  Sales: mean 250.5 counts as 251; 251 - 16.5 % - 100 = 109.585.
    assert tuple(rows[1]) == (1, "КЕДР", DAY, D(300), 1, 151, D(100), D(501), 2, 220, D(200), D(0), D("30.25"), D(5))
    assert rows[3].standard_profit == D("17.50") and rows[3].sales_count == 0


def test_rollup_sums_product_days(shop):
    row, = pnl.pnl_rollup(pnl.product_days(shop), dt.date(2025, 12, 29)).collect()
    assert tuple(row) == ("КЕДР", 300, 501, 151, 220, 2, 1, 30, 5, 190, 100, 200, 18, DAY)
    assert pnl.pnl_rollup(pnl.product_days(shop), dt.date(2026, 3, 1)).collect() == []


def test_a_line_that_moves_to_an_earlier_week_counts_there_only(spark, scratch):
    fields = {f.name: None for f in SETTLEMENT_SCHEMA}
    schema = "fetched_at timestamp, page_no int, line_pos int, errors string, " + ", ".join(
        f"{name} {kind}" for name, kind in {**dict.fromkeys(fields, "string"), "realizationreport_id": "long", "rrd_id": "long",
                                            **dict.fromkeys(("ppvz_for_pay", "delivery_rub", "penalty", "deduction"), "double")}.items())

    def line(rrd_id, day, week, pay, doc=settlements.DOC_SALE):
        row = fields | {"realizationreport_id": 5, "rrd_id": rrd_id, "srid": f"s{rrd_id}", "account": "Кедр", "date_from": week,
                        "doc_type_name": doc, "ppvz_for_pay": pay, "delivery_rub": 0.0, "penalty": 0.0, "deduction": 0.0}
        return (dt.datetime(2025, 12, day), 1, rrd_id, None, *row.values())

    back = settlements.DOC_RETURN
    first = [line(1, 23, "2025-12-22", 100.0), line(2, 23, "2025-12-22", 40.0), line(3, 23, "2025-12-22", 10.0, back),
             line(4, 9, "2025-12-08", 70.0), line(5, 9, "2025-12-08", 20.0, back)]
    moved = line(2, 28, "2025-12-08", 45.0)  # a later fetch puts the second line two weeks back
    raw = spark.createDataFrame([*first, moved], schema)
    recent = settlements.settlements(settlements.landed_since(raw, dt.date(2025, 12, 15)))
    totals = {r.date_from.isoformat(): r.total for r in settlements.payout_daily_total(recent, dt.date(2025, 12, 29)).collect()}
    assert totals == {"2025-12-22": D(90)}

    target = f"{scratch}/fin_reports_full"
    settlements.load_settlements(spark, spark.createDataFrame(first, schema), target)
    stored = settlements.load_settlements(spark, raw, target, as_of=dt.date(2025, 12, 29), weeks=1)
    assert sorted((r.rrd_id, r.date_from.isoformat(), r.ppvz_for_pay) for r in stored.collect()) == [
        (1, "2025-12-22", D(100)), (2, "2025-12-08", D(45)), (3, "2025-12-22", D(10)), (4, "2025-12-08", D(70)), (5, "2025-12-08", D(20))]
