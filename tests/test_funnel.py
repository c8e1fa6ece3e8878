"""Funnel rules on small hand-built funnel items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellerlake.plans import funnel
from sellerlake.sources.tables import Tables

ITEM = ("account string, report string, fetched_at timestamp_ntz, page_no int, item_pos int, "
        "product struct<nmId: bigint, vendorCode: string, title: string, subjectId: bigint, subjectName: string, "
        "brandName: string, productRating: double, feedbackRating: double, "
        "stocks: struct<wb: bigint, mp: bigint, balanceSum: bigint>>, "
        "statistic struct<selected: struct<period: struct<start: string, end: string>, openCount: bigint, "
        "cartCount: bigint, orderCount: bigint, orderSum: bigint, buyoutCount: bigint, buyoutSum: bigint, "
        "cancelCount: bigint, cancelSum: bigint, avgPrice: double, avgOrdersCountPerDay: double, "
        "shareOrderPercent: double, addToWishlist: bigint, timeToReady: struct<days: int, hours: int, mins: int>, "
        "localizationPercent: double>>")


def item(account, day, fetched, nm=1, orders_sum=100, opens=10, page=1, pos=0, title="t", code="wild1-x",
         report="daily", start=None, ttr=(0, 1, 5)):
    product = (nm, code, title, 5, "Футболки", "B", 4.5, 4.0, None)
    stat = ((start or day, day), opens, 3, 2, orders_sum, 1, 50, 0, 0, 12.345, 1.5, 2.0, 0, ttr, 50.0)
    return (account, report, fetched, page, pos, product, (stat,))


def items(spark, rows):
    return spark.createDataFrame(rows, ITEM)


T0 = dt.datetime(2025, 12, 2, 8, 0)


def test_flatten_defaults(spark):
    df = funnel.flatten_funnel(items(spark, [item("A", "2025-12-01", T0, ttr=(None, 2, None))]))
    r = df.first()
    assert (r.stocks_wb, r.time_to_ready, r.month, r.wild, str(r.avg_price)) == (None, 120, "12-2025", "wild1", "12.35")


def test_daily_choice_latest_then_best_account(spark):
    rows = [
        item("A", "2025-12-01", T0, orders_sum=100),
        item("A", "2025-12-01", T0 + dt.timedelta(days=3), orders_sum=90),   # revision wins within A
        item("B", "2025-12-01", T0, orders_sum=95),                          # B beats A's revision
        item("C", "2025-12-01", T0, orders_sum=None),                        # NULL orders_sum is last
        item("A", "2025-12-02", T0, orders_sum=50, opens=5),
        item("B", "2025-12-02", T0, orders_sum=50, opens=5),                 # full tie: smaller account
    ]
    got = {(r.date.isoformat(), r.account, r.orders_sum)
           for r in funnel.funnel_daily_all(items(spark, rows)).collect()}
    assert got == {("2025-12-01", "B", 95), ("2025-12-02", "A", 50)}


def test_overlong_titles_are_rejected_with_reason(spark, scratch):
    rows = [item("A", "2025-12-20", T0, title="x" * 256), item("A", "2025-12-21", T0, title="ок")]
    df = items(spark, rows)
    out = funnel.load_funnel_daily(spark, df, scratch + "/fd", dt.date(2025, 12, 29), rejects=scratch + "/rej")
    assert [r.date for r in out.collect()] == [dt.date(2025, 12, 21)]
    rej = spark.read.parquet(scratch + "/rej").collect()
    assert len(rej) == 1 and "title" in rej[0].reason


def test_daily_load_respects_window_and_fetch_cutoff(spark, scratch):
    rows = [item("A", "2025-12-01", T0), item("A", "2025-11-30", T0),
            item("A", "2025-12-05", dt.datetime(2025, 12, 30, 1), orders_sum=7)]
    out = funnel.load_funnel_daily(spark, items(spark, rows), scratch + "/fd", dt.date(2025, 12, 29))
    assert sorted(r.date.isoformat() for r in out.collect()) == ["2025-12-01"]


def test_replay_equals_restated_closed_form(spark, scratch):
    rows = []
    for d in range(1, 9):
        day = dt.date(2025, 6, d)
        for lag, osum in ((1, 10), (3, 20), (40, 99)):
            fetched = dt.datetime.combine(day + dt.timedelta(days=lag), dt.time(6))
            rows.append(item("A", day.isoformat(), fetched, orders_sum=osum + d))
    df = items(spark, rows)
    first, last = dt.date(2025, 6, 2), dt.date(2025, 6, 12)
    replayed = funnel.replay_daily_loads(spark, df, scratch + "/fd", first, last, days=5)
    closed = funnel.restated_funnel_daily(df, first, last, days=5)

    def key(r):
        return (r.nm_id, r.date, r.orders_sum)

    assert sorted(map(key, replayed.collect())) == sorted(map(key, closed.collect()))


def test_month_load_keeps_every_account_and_snapshot(spark, scratch):

    def m(acc, end, f):
        return item(acc, end, f, report="monthly", start="2025-12-01")

    rows = [m("A", "2025-12-10", T0), m("A", "2025-12-20", T0), m("a", "2025-12-20", T0)]
    out = funnel.load_funnel_month(spark, items(spark, rows), scratch + "/fm", dt.date(2025, 12, 29))
    assert sorted((r.account, r.date.day) for r in out.collect()) == [("A", 10), ("A", 20), ("a", 20)]


def test_upsert_batch_laws(spark, scratch, data_root):
    df = Tables(spark, f"{data_root}/sf0.001").funnel_items
    cut = dt.datetime(2025, 10, 1)
    first = funnel.upsert_funnel_batch(spark, df, scratch + "/a", cut).count()
    table = funnel.funnel_month_table(spark, scratch + "/a")
    batch = funnel.flatten_items(df.where(F.col("report") == "monthly")).where(
        F.col("fetched_at") >= F.lit(cut).cast("timestamp_ntz"))
    from sellerlake.operators.dedup import latest_per_key
    batch = latest_per_key(batch, funnel.MONTH_KEY, funnel.ARRIVAL).select(funnel.FUNNEL_COLUMNS)
    table.upsert(batch)
    assert table.read().count() == first


def test_forecast_uses_weekly_median(spark):
    rows = []
    start = dt.date(2025, 12, 22)
    for week, orders in enumerate([7, 700, 14, 21]):
        day = start - dt.timedelta(days=7 * week + 1)
        rows.append((1, day, orders))
    fd = spark.createDataFrame(rows, "nm_id bigint, date date, order_count bigint")
    got = funnel.orders_forecast(fd, start).first().forecast
    assert got == 17.5


def test_only_needed_columns_are_shuffled(spark, data_root):
    items = Tables(spark, f"{data_root}/sf0.001").funnel_items
    revenue = funnel.order_revenue(funnel.funnel_daily_all(items, ["account", "date", "orders_sum", "order_count"]))
    plan = revenue._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan.split("RepartitionByExpression")[1].split("\n")[1]
    assert "orders_sum" in shuffled and "avg_price" not in shuffled and "balance_sum" not in shuffled
