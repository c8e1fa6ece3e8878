"""Account charges shared over products, shifts in weekly levels and overdue orders, against worked or plainly computed results."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict
from decimal import Decimal as D
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlake.plans import account_weeks as weeks
from sellerlake.plans.settlements import settlements
from sellerlake.sources.tables import Tables
from sellerlake.streaming import overdue
from tests.conftest import duck_for
from tests.helpers import assert_same

MONDAY = dt.date(2025, 12, 1)
LINES = ("account string, date_from date, nm_id long, doc_type_name string, ppvz_for_pay decimal(12,2), delivery_rub decimal(12,2), "
         "penalty decimal(12,2), deduction decimal(12,2), retail_price_withdisc_rub decimal(12,2)")


def test_charges_without_a_product_follow_revenue(spark):
    lines = [("A", MONDAY, 1, "Продажа", D(80), D(5), None, None, D(100)), ("A", MONDAY, 2, "Продажа", D(150), None, None, None, D(200)),
             ("A", MONDAY, 2, "Возврат", D(50), D(5), None, None, D(70)), ("A", MONDAY, 3, None, None, D(7), None, None, D(900)),
             ("A", MONDAY, None, None, None, None, D(1), D(9), None),
             # no revenue: the amount stays in a row of its own
             ("B", None, 1, "Возврат", D(10), None, None, None, D(10)), ("B", None, None, "", None, None, None, D("2.50"), None),
             # nothing to keep
             ("C", MONDAY, None, None, None, D(1), D(-1), None, None), ("C", MONDAY, 4, None, None, None, None, None, None)]
    got = {(r.account, r.nm_id): (r.date_from, r.direct, r.revenue, r.shared, r.total)
           for r in weeks.share_account_charges(spark.createDataFrame(lines, LINES)).collect()}
    first, second = got.pop(("A", 1)), got.pop(("A", 2))
    assert first[:3] == (MONDAY, D(75), D(100)) and first[3] in (D("-3.33"), D("-3.34"))
    assert second[:3] == (MONDAY, D(95), D(200)) and second[3] in (D("-6.66"), D("-6.67"))
    assert first[3] + second[3] == D(-10) and first[4] == first[1] + first[3]
    assert got == {("A", 3): (MONDAY, D(-7), D(0), D(0), D(-7)), ("B", 1): (None, D(-10), D(0), D(0), D(-10)),
                   ("B", None): (None, D(0), D(0), D("-2.50"), D("-2.50")), ("C", 4): (MONDAY, D(0), D(0), D(0), D(0))}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_product_totals_add_up_to_the_payout(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    rows = weeks.run_share_account_charges(spark, folder).cache()
    sums = rows.groupBy("account", "date_from").agg(F.sum("total").cast("decimal(18,2)").alias("total"))
    assert_same(sums, duck_for(folder), weeks.WEEKLY_PAYOUT_SQL)
    by_week = defaultdict(list)
    for r in rows.where("nm_id is not null").collect():
        by_week[r.account, r.date_from].append(r)
    for products in by_week.values():
        shared, revenue = sum(r.shared for r in products), sum(r.revenue for r in products)
        assert all(abs(Fraction(r.shared) - Fraction(shared) * Fraction(r.revenue) / Fraction(revenue)) < Fraction(1, 100) for r in products if revenue)


def plain_cuts(values):
    """Every way to cut the series, in exact numbers."""
    def deviations(run):
        return sum((v - Fraction(sum(run), len(run))) ** 2 for v in run)
    n, options = len(values), []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            total = sum(deviations(values[a:b]) for a, b in zip(edges, edges[1:])) + Fraction(count, 5) * deviations(values)
            options.append((total, count, list(cuts)))
    return min(options)[2]


def test_cuts_equal_those_of_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(250):
        values = [rng.randrange(4) for _ in range(rng.randrange(1, 9))]
        assert weeks.cut_series(np.array(values, float) / 7) == plain_cuts(values), values
    assert weeks.cut_series(np.full(60, 0.1)) == []


def test_shifted_weeks_and_their_levels(spark):
    monday = [MONDAY + dt.timedelta(weeks=i) for i in range(6)]
    data = [("а" if i % 2 else "А", day, kind, D(delivery), D(amount), quantity) for i, day in enumerate(monday)
            for kind, delivery, amount, quantity in (("Продажа", 10 if i < 3 else 30, 100, 10), ("Возврат", 0, 50, 2))]
    data += [("А", None, "Продажа", D(9), D(1), 1), ("А", monday[-1] + dt.timedelta(weeks=1), "Возврат", D(9), D(1), 5)]  # no week; nothing sold
    lines = spark.createDataFrame(data, "account string, date_from date, doc_type_name string, delivery_rub decimal(12,2), retail_amount decimal(12,2), quantity int")
    assert [(r.account, r.measure, r.week, round(r.mean_before, 9), round(r.mean_after, 9)) for r in weeks.settlement_shifts(lines).collect()] == [
        ("А", "logistics", monday[3], 0.1, 0.3)]


def test_shifts_run_over_landed_lines(spark, data_root):
    folder = f"{data_root}/sf0.01"
    shares = weeks.weekly_shares(settlements(Tables(spark, folder).settlement_lines)).collect()
    series = defaultdict(list)
    for r in sorted(shares, key=lambda r: r.week):
        series[r.account, r.measure].append(r)
    want = {(*key, rows[cut].week) for key, rows in series.items() for cut in weeks.cut_series(np.array([r.value for r in rows]))}
    assert {(r.account, r.measure, r.week) for r in weeks.run_settlement_shifts(spark, folder).collect()} == want


def test_overdue_orders_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert_same(overdue.run_stream_overdue_orders(spark, folder), duck_for(folder), overdue.STREAM_OVERDUE_ORDERS_SQL)


def test_alerts_are_raised_and_withdrawn_across_restarts(spark, scratch):
    # made-up feeds: each run lands one more file per feed
    def changed(day):
        return dt.datetime(2025, 11, day, 12)

    first = dt.date(2025, 11, 1)
    orders = [[("open", "ю", 1, first, changed(1), False), ("sold", "a", 2, first, changed(1), False), ("late", "a", 3, first, changed(1), False)],
              [("open", "ю", 1, first, changed(1), False), ("cancelled", "a", 4, first, changed(9), True), ("new", "a", 5, dt.date(2025, 12, 20), changed(9), False)],
              [("cancelled", "a", 4, first, changed(1), False)]]
    sales = [[("late", dt.date(2025, 11, 16))], [("sold", dt.date(2025, 11, 15)), ("unknown", first)], [("sold", dt.date(2025, 12, 15))]]
    seen = []
    for run, (ordered, sold) in enumerate(zip(orders, sales)):
        for name, rows, schema in (("orders", ordered, "srid string, account string, nm_id long, date date, last_change_date timestamp_ntz, is_cancel boolean"),
                                   ("sales", sold, "srid string, date date")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        alerts = overdue.stream_overdue_orders(spark, f"{scratch}/orders", f"{scratch}/sales", f"{scratch}/checkpoint", f"{scratch}/log", max_files_per_trigger=1)
        seen.append({r.srid: (r.account, r.nm_id, r.alert_date) for r in alerts.collect()})
    standing = {"open": ("Ю", 1, dt.date(2025, 11, 15)), "late": ("a".upper(), 3, dt.date(2025, 11, 15))}
    assert seen == [standing | {"sold": ("A", 2, dt.date(2025, 11, 15))}, standing, standing]


def test_lines_that_landed_long_ago_leave_the_state_but_not_the_alerts(spark, scratch):
    # made-up feeds whose files landed three months apart
    day, noon, known, held = dt.date(2025, 11, 1), dt.datetime(2025, 11, 1, 12), set(), []
    for month, ordered, sold in ((1, ["a", "b"], "z"), (4, ["c"], "z"), (7, ["d"], "z"), (10, ["a"], "b")):
        for name, rows, schema in (
                ("orders", [(s, "x", 1, day, noon, False) for s in ordered], "srid string, account string, nm_id long, date date, last_change_date timestamp_ntz, is_cancel boolean"),
                ("sales", [(sold, day)], "srid string, date date")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            for file in {f.path for f in os.scandir(f"{scratch}/{name}")} - known:
                os.utime(file, (dt.datetime(2020, month, 5).timestamp(),) * 2)
                known.add(file)
        alerts = overdue.stream_overdue_orders(spark, f"{scratch}/orders", f"{scratch}/sales", f"{scratch}/checkpoint", f"{scratch}/log")
        held.append({r.srid for r in spark.read.format("statestore").load(f"{scratch}/checkpoint").select("key.srid").collect()})
    assert held[0] == {"a", "b", "z"} and "c" in held[1] and "c" not in held[3]
    # b was sold in time, which became known long after the line had been forgotten
    assert {r.srid for r in alerts.collect()} == {"a", "c", "d"}
