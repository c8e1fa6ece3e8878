"""Calendar windows and P&L edge cases on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.plans import funnel, pnl
from tests.test_funnel import item, items


def test_daily_window_on_new_year(spark):
    rows = [item("A", d, dt.datetime(2025, 1, 1, 5)) for d in ("2024-12-03", "2024-12-04", "2024-12-31", "2025-01-01")]
    batch, _ = funnel.daily_batch(items(spark, rows), dt.date(2025, 1, 1))
    assert sorted(r.date.isoformat() for r in batch.collect()) == ["2024-12-04", "2024-12-31"]


def test_month_batch_spans_thirteen_months_across_leap_february(spark):
    def m(start, end, fetched):
        return item("A", end, fetched, report="monthly", start=start)

    rows = [m("2023-02-01", "2023-02-28", dt.datetime(2023, 3, 1)), m("2023-03-01", "2023-03-31", dt.datetime(2023, 4, 1)),
            m("2024-02-01", "2024-02-29", dt.datetime(2024, 3, 1)), m("2024-03-01", "2024-03-01", dt.datetime(2024, 3, 1)),
            m("2024-03-01", "2024-03-02", dt.datetime(2024, 3, 3))]
    batch, _ = funnel.month_batch(items(spark, rows), dt.date(2024, 3, 1))
    assert sorted(r.date.isoformat() for r in batch.collect()) == ["2023-03-31", "2024-02-29", "2024-03-01"]
    ytd = funnel.funnel_ytd(batch, dt.date(2024, 3, 1)).collect()
    assert [r.date.isoformat() for r in ytd] == ["2024-02-29"]


def test_tariff_model_with_zero_revenue_and_no_ads(spark, data_root):
    from sellerlake.sources.tables import Tables
    t = Tables(spark, f"{data_root}/sf0.001")
    out = pnl.pnl_tariff(t, dt.date(2025, 12, 29), 28)
    zero = out.where(F.col("revenue") == 0).collect()
    assert all(r.profit_percent == 0 for r in zero)
    assert out.where(F.col("profit_percent").isNull()).count() == 0


def test_rollup_charges_each_campaign_once(spark, data_root):
    from sellerlake.plans import ads
    from sellerlake.sources.tables import Tables
    t = Tables(spark, f"{data_root}/sf0.01")
    as_of = dt.date(2025, 12, 29)
    rolled = pnl.pnl_rollup(pnl.product_days(t), as_of, 30)
    total = sum(r.adv_spend for r in rolled.collect())
    registry = ads.registry_rows(t.campaigns).where(F.col("nm_id").isNotNull() & (F.upper("account") != "0"))
    spend = (t.ad_spend.where(F.col("date").between(F.lit(as_of - dt.timedelta(days=30)),
                                                    F.lit(as_of - dt.timedelta(days=1))))
             .join(registry.select("advert_id"), "advert_id"))
    exact = spend.select(ads.spend_sums()[0]).first()[0]
    assert abs(Decimal(total) - exact) <= Decimal("0.5") * rolled.count()
