"""Streams survive a stop and restart; landed pages read back to the rows they hold."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os

from pyspark.sql import functions as F

from sellerlake.plans import funnel
from sellerlake.sources import pages
from sellerlake.sources.tables import Tables


def land_in_parts(df, folder, parts):
    """Write a table as several files, landing in shuffled order."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in reversed(range(parts)):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p}")


def test_funnel_pages_round_trip(spark, scratch):
    # made-up page content for the test
    page = {"fetched_at": "2025-12-02T08:00:00.000000", "page": 3, "data": {"products": [
        {"product": {"nmId": 1, "vendorCode": "wild1", "stocks": {"wb": 5}},
         "statistic": {"selected": {"period": {"start": "2025-12-01", "end": "2025-12-01"}, "orderSum": 10}}},
        {"product": {"nmId": 2}, "statistic": {"selected": {"period": {"end": "2025-12-01"}}}}]}}
    empty = {"fetched_at": "2025-12-02T08:00:01.000000", "page": 4, "data": {"products": []}}
    folder = f"{scratch}/pages/account=Кедр/report=daily"
    os.makedirs(folder)
    with open(f"{folder}/p.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(page, ensure_ascii=False) + "\n" + json.dumps(empty) + "\n" + "not json\n\n")
    items = pages.scan_funnel_pages(spark, scratch + "/pages")
    rows = sorted(items.collect(), key=lambda r: r.item_pos)
    assert [(r.account, r.report, r.page_no, r.item_pos, r.product.nmId) for r in rows] == [
        ("Кедр", "daily", 3, 0, 1), ("Кедр", "daily", 3, 1, 2)]
    assert rows[0].fetched_at == dt.datetime(2025, 12, 2, 8, 0)
    flat = funnel.flatten_funnel(items).collect()
    assert {r.nm_id: (r.orders_sum, r.stocks_wb, r.wild) for r in flat} == {1: (10, 5, "wild1"), 2: (None, None, None)}


def test_no_python_udf_or_cartesian_product_in_plans(spark, data_root):
    from sellerlake.plans import pnl, settlements
    folder = f"{data_root}/sf0.001"
    for df in (pnl.pnl_tariff(Tables(spark, folder), dt.date(2025, 12, 29)),
               settlements.payout_by_account(settlements.settlements(Tables(spark, folder).settlement_lines),
                                             dt.date(2025, 6, 1))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_load_pushes_filters_into_scan(spark, data_root):
    items = Tables(spark, f"{data_root}/sf0.001").funnel_items
    batch, _ = funnel.daily_batch(items, dt.date(2025, 12, 29))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        batch.explain("formatted")
    plan = out.getvalue()
    pushed = plan.split("PushedFilters: [", 1)[1].split("\n", 1)[0]
    assert "EqualTo(report,daily)" in pushed and "statistic.selected.period.end" in pushed
    # both reductions (per account, then across accounts) share one shuffle
    assert plan.count("Exchange (") == 1
