"""Tariffs in force, last known costs, price floors, subtotals and estimates, with hand-computed or plainly computed results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlake.plans import ads, insights, orders, pnl, prices
from sellerlake.sources.tables import Tables
from sellerlake.streaming import order_sales
from tests.conftest import duck_for
from tests.helpers import assert_same


def day(month, number):
    return dt.date(2025, month, number)


@pytest.fixture
def shop(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    noon = dt.datetime(2025, 12, 30)
    return {
        "articles": table("nm_id long, account string, local_vendor_code string, subject_name string",
                          (1, "A", "c1", "soap"), (1, "B", "c1", "soap"), (1, "B", "c9", None), (2, "A", "c2", "tea"), (4, None, None, None)),
        "tariffs": table("subject_name string, date_from date, fbs_individual_conditions string",
                         ("soap", day(1, 1), "20"), ("soap", day(10, 1), "10,5"), ("soap", day(10, 1), "8"), ("soap", day(12, 15), None), (" tea", day(1, 1), "5")),
        "cost_prices": table("local_vendor_code string, date date, purchase_price decimal(12,2)",
                             ("c1", day(11, 1), D(70)), ("c1", day(12, 5), D(80)), ("c1", day(12, 5), D(81)), ("c1", day(12, 9), None), ("c1", day(12, 25), D(90))),
        "order_lines": table("srid string, nm_id long, date date, last_change_date timestamp, price_with_disc decimal(12,2), is_cancel boolean",
                             ("a", 1, day(9, 30), noon, D("99.90"), False), ("b", 1, day(10, 1), noon, D("100.10"), False),
                             ("c", 1, day(12, 10), noon, D(90), False), ("d", 2, day(12, 10), noon, D(10), False),
                             ("e", 1, day(12, 16), noon, D(200), False), ("f", 1, day(12, 11), noon, D(1), True), ("g", 3, day(12, 1), noon, None, False)),
        "sale_records": table("sale_id string, nm_id long, date date, price_with_disc decimal(12,2), is_realization boolean",
                              ("S1", 2, day(12, 10), D(10), True), ("S2", 1, day(12, 10), D(90), True), ("S3", 1, day(10, 31), D(90), True), ("R1", 1, day(12, 12), D(90), False)),
    }


def test_each_order_pays_the_tariff_of_its_day(shop):
    rows = {(r.srid, r.subject_name): (r.tariff_from, r.rate, r.commission)
            for r in prices.order_commission(shop["order_lines"], shop["articles"], shop["tariffs"]).collect()}
    assert rows["a", "soap"] == (day(1, 1), D(20), D("19.98"))
    assert rows["b", "soap"] == (day(10, 1), D("10.5"), D("10.51"))
    assert rows["e", "soap"] == (day(12, 15), None, None)  # an unreadable tariff still ends the one before
    assert rows["a", None] == rows["d", "tea"] == rows["g", None] == (None, None, None) and len(rows) == 12


def test_sales_get_the_last_price_known_by_their_day(shop):
    rows = prices.attach_last_known_cost(shop["sale_records"], shop["articles"], shop["cost_prices"]).collect()
    got = Counter((r.sale_id, r.local_vendor_code, r.purchase_price, r.price_date, r.age_days) for r in rows)
    assert got == Counter({("S1", "c2", None, None, None): 1, ("S2", "c1", D(81), day(12, 5), 5): 2, ("S2", "c9", None, None, None): 1,
                           ("S3", "c1", None, None, None): 2, ("S3", "c9", None, None, None): 1})


def test_price_floor_and_orders_below_it(shop):
    def floors(as_of):
        found = prices.price_floor(shop["articles"], shop["cost_prices"], shop["tariffs"], shop["order_lines"], as_of, day(12, 1))
        return {r.nm_id: tuple(r)[1:] for r in found.collect()}

    # 81 / (1 - 0.165) = 97.0059..., so 97.01; the order at 90 lacks 81 - 90 * 0.835 = 5.85.
    assert floors(day(12, 14)) == {1: (D(81), D("10.5"), D("97.01"), 1, 1, D("5.85")), 2: (None, None, None, 1, None, None), 4: (None, None, None, 0, None, None)}
    assert floors(day(12, 28))[1] == (D(90), None, None, 2, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prices_and_joined_feeds_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    con = duck_for(path)
    assert_same(prices.run_order_commission(spark, path), con, prices.ORDER_COMMISSION_SQL)
    assert_same(prices.run_attach_last_known_cost(spark, path), con, prices.ATTACH_LAST_KNOWN_COST_SQL)
    assert_same(order_sales.run_stream_order_sales(spark, path), con, order_sales.STREAM_ORDER_SALES_SQL)


def test_joined_feeds_go_on_after_a_stop(spark, scratch):
    # made-up orders and sales; each list lands as one file, the sale of "b" before its order
    landed = [([("a", day(6, 2))], [("Sb", "b", day(6, 20)), ("Sz", "z", day(6, 3))]),
              ([("b", day(6, 5)), ("a", day(6, 2))], [("Sa", "a", day(6, 30)), ("Ra", "a", day(7, 2)), ("Sa", "a", day(6, 30)), ("Sl", "a", day(8, 30))])]
    counts = []
    for new_orders, new_sales in landed:
        spark.createDataFrame(new_orders, "srid string, date date").coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
        (spark.createDataFrame([(*s, "A", 1, D(5)) for s in new_sales], "sale_id string, srid string, date date, account string, nm_id long, price_with_disc decimal(12,2)")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/sales"))
        found = order_sales.stream_order_sales(spark, f"{scratch}/orders", f"{scratch}/sales", f"{scratch}/checkpoint", f"{scratch}/matches")
        counts.append(found.count())
    assert counts == [0, 3]
    assert sorted((r.sale_id, r.kind, r.days) for r in found.collect()) == [("Ra", "return", 30), ("Sa", "sale", 28), ("Sb", "sale", 15)]


def test_subtotals_tell_missing_accounts_from_totals(spark):
    a, b = day(12, 7), day(12, 8)  # a Sunday and the Monday after it
    sales = spark.createDataFrame([("X", a, D(100)), ("X", b, D("0.01")), (None, b, D(50))], "account string, date date, sales_sum decimal(18,2)")
    costs = spark.createDataFrame([("X", a, D(10)), ("X", b, None)], "account string, date date, cost_price_sales decimal(18,2)")
    spend = spark.createDataFrame([("Y", a, D(7))], "account string, date date, adv_spend decimal(18,2)")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in insights.profit_subtotals(sales, costs, spend).collect()}
    assert rows["total", None, None] == (D("150.01"), D(10), D(7), D("85.01"))
    assert rows["account", None, None] == (D(50), D(0), D(0), D(34)) and rows["account", "Y", None][3] == D(-7)
    assert rows["week", None, day(12, 1)] == rows["day", None, a] == (D(100), D(10), D(7), D(51))
    assert rows["account_day", None, b] == rows["account_week", None, b] == (D(50), D(0), D(0), D(34))
    assert Counter(level for level, *_ in rows) == {"account_day": 4, "account_week": 4, "account": 3, "day": 2, "week": 2, "total": 1}
    assert insights.profit_subtotals(sales.limit(0), costs.limit(0), spend.limit(0)).collect() == []


def test_ad_effect_matches_plain_least_squares(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    spend = ads.ad_spend_by_product(t.ad_spend, ads.registry_rows(t.campaigns)).cache()
    metrics = pnl.article_daily_metrics(t.order_lines, t.net_profits).cache()
    days = [insights.FIRST_DAY + dt.timedelta(days=i) for i in range(210)]
    fitted = np.array([d < insights.TEST_FROM for d in days])
    x, y = defaultdict(lambda: np.zeros(210)), defaultdict(lambda: np.zeros(210))
    for rows, table, value in ((spend, x, "adv_spend"), (metrics, y, "orders_count")):
        for r in rows.collect():
            if 0 <= (i := (r.date - days[0]).days) < 210:
                table[r.nm_id][i] = float(r[value])
    weekdays = np.eye(7)[[d.weekday() for d in days]]
    got = {r.nm_id: r for r in insights.ad_spend_effect(spend, metrics).collect()}
    assert set(got) == {r.nm_id for r in spend.select("nm_id").distinct().collect()}
    for nm_id, row in got.items():
        spent, sold = x[nm_id], y[nm_id]
        assert row.mean_error == pytest.approx(np.sqrt(np.mean((sold[~fitted] - sold[fitted].mean()) ** 2)), rel=1e-6, abs=1e-9)
        if all(np.ptp(spent[fitted & (weekdays[:, w] == 1)]) == 0 for w in range(7)):
            assert row.effect is None and row.model_error is None
            continue
        design = np.column_stack([weekdays, spent])
        found = np.linalg.lstsq(design[fitted], sold[fitted], rcond=None)[0]
        assert row.effect == pytest.approx(found[-1], rel=1e-5, abs=1e-10)
        assert row.model_error == pytest.approx(np.sqrt(np.mean((sold[~fitted] - design[~fitted] @ found) ** 2)), rel=1e-5, abs=1e-9)


def test_near_codes_match_all_pairs(spark):
    codes = ["wild100012", "WILD100012", "wild1000123", "wild100012 ", "wild100013-red", "wild100013-re", "ab", "AB", "abc", "", "aaaa", "aaaaa", "wild100012-x"]
    left, right = codes[::2], codes[1::2] + ["wild100012"]

    def pieces(code):
        return {code.lower()[i:i + 3] for i in range(max(1, len(code) - 2))}

    want = {(a, b): len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) for a in left for b in right}
    found = insights.similar_codes(*(spark.createDataFrame([(c,) for c in side], "code string") for side in (left, right)))
    assert {(r.code, r.other): r.similarity for r in found.collect()} == {pair: s for pair, s in want.items() if s >= 0.8}


def test_order_sketches_answer_any_span(spark, data_root, scratch):
    lines = Tables(spark, f"{data_root}/sf0.1").order_lines
    sketches = orders.store_order_sketches(lines, f"{scratch}/sketches")
    first, last = day(9, 1), day(9, 5)
    got = {(r.account, r.span_end, r.span_days): r.est_orders for r in orders.distinct_orders_any_span(sketches, (7, 90), first, last).collect()}
    for end in (first, last):
        for span in (7, 90):
            exact = (lines.where(F.col("date").between(F.lit(end - dt.timedelta(days=span - 1)), F.lit(end)))
                     .groupBy(F.upper("account").alias("a")).agg(F.count_distinct("order_id").alias("n")).collect())
            assert {r.a for r in exact} == {a for a, e, s in got if (e, s) == (end, span)}
            assert all(abs(got[r.a, end, span] - r.n) <= max(1, 0.1 * r.n) for r in exact)
