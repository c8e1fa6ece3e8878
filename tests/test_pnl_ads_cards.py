"""Profit, advertising and card rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.plans import ads, cards, orders, pnl
from sellerlake.sources.tables import Tables

D = dt.date(2025, 12, 10)


def articles(spark, rows):
    return spark.createDataFrame(rows, "nm_id bigint, account string, local_vendor_code string, "
                                       "subject_name string, brand_name string")


def sales(spark, rows):
    return spark.createDataFrame(rows, "sale_id string, srid string, account string, nm_id bigint, date date, "
                                       "last_change_date timestamp_ntz, price_with_disc decimal(12,2), "
                                       "for_pay decimal(12,2), is_realization boolean")


def costs(spark, rows):
    return spark.createDataFrame(rows, "local_vendor_code string, date date, purchase_price decimal(12,2), "
                                       "updated_at timestamp_ntz")


def test_cost_of_sales_charges_unpriced_sales_the_mean(spark):
    ts = dt.datetime(2025, 12, 11)
    arts = articles(spark, [(1, "кедр", "w1", "s", "b"), (2, "Кедр", "w2", "s", "b"), (3, "Кедр", "w3 ", "s", "b")])
    sl = sales(spark, [("S1", "r1", "x", 1, D, ts, Decimal("100"), None, True),
                       ("S1", "r1", "x", 1, D, ts, Decimal("100"), None, True),   # exact repeat
                       ("S2", "r2", "x", 2, D, ts, Decimal("50"), None, True),
                       ("S3", "r3", "x", 3, D, ts, Decimal("70"), None, True),    # code with a trailing space
                       ("R1", "r4", "x", 1, D, ts, Decimal("100"), None, False),
                       ("S4", "r5", "x", 9, D, ts, Decimal("10"), None, None)])
    cp = costs(spark, [("w1", D, Decimal("10.00"), ts), ("w1", D, Decimal("12.00"), ts), ("w2", D, Decimal("5.01"), ts)])
    got = {r.account: r.cost_price_sales for r in pnl.cost_of_sales(sl, arts, cp).collect()}
    # three realized sales, mean cost of the priced ones (12.00 and 5.01)
    assert got == {"КЕДР": Decimal("25.52")}
    gaps = pnl.cost_coverage_gaps(sl, arts, cp).first()
    assert (gaps.realized, gaps.without_cost) == (3, 1)


def test_unit_profit_rounds_half_away(spark):
    ts = dt.datetime(2025, 12, 11)
    arts = articles(spark, [(1, "A", "w1", "Футболки", "b")])
    ol = spark.createDataFrame(
        [("o1", "A", 1, "s", 1, "w1", D, ts, ts, Decimal("1000.00"), 0, "W", False),
         ("o2", "A", 2, "s", 1, "w1", D, ts, ts, Decimal("1001.00"), 0, "W", True)],
        "srid string, account string, order_id bigint, supply_id string, nm_id bigint, supplier_article string, "
        "date date, order_ts timestamp_ntz, last_change_date timestamp_ntz, price_with_disc decimal(12,2), "
        "discount_percent int, warehouse_name string, is_cancel boolean")
    tariffs = spark.createDataFrame([("Футболки", 10, "12,5", dt.date(2025, 10, 1))],
                                    "subject_name string, fbo_individual_conditions bigint, "
                                    "fbs_individual_conditions string, date_from date")
    cp = costs(spark, [("w1", D, Decimal("100.50"), ts)])
    npf = spark.createDataFrame([], "nm_id bigint, date date, net_profit decimal(12,2), sum_net_profit decimal(12,2)")
    r = pnl.article_unit_profit(ol, arts, cp, tariffs, npf).first()
    # P = round(1000.5) = 1001; 1001 - 1001 * 18.5 / 100 - 100.50 = 715.315 -> 715
    assert (r.unit_profit, r.profit, r.orders_count, r.purchase_orders_price) == (715, 1430, 2, Decimal("201.00"))


def test_campaign_lists_and_batches(spark):
    ts = dt.datetime(2025, 12, 1)
    rows = [(i, "A", "manual", 9, 8, 100 + i, "c", ts) for i in range(1, 102)]
    rows += [(1, "A", "unified", 9, 8, None, "c", ts),                       # in both listings
             (500, "B", "manual", 9, 8, 1, "c", ts), (500, "B", "manual", 7, 8, 1, "c", ts + dt.timedelta(1)),
             (600, "B", "unified", 4, 8, 1, "c", ts)]                         # not live
    camps = spark.createDataFrame(rows, "advert_id bigint, account string, listing string, status int, type int, "
                                        "nm_id bigint, name string, fetched_at timestamp_ntz")
    live = ads.live_campaign_ids(camps)
    assert live.count() == 101
    work = ads.campaign_day_worklist(live, dt.date(2025, 12, 29), 3).collect()
    assert len(work) == 6
    first = [w for w in work if w.batch_no == 0][0]
    assert first.campaigns == 100 and first.ids.startswith("1,2,3,") and " " not in first.ids
    assert [w.ids for w in work if w.batch_no == 1][0] == "101"
    reg = {r.advert_id: r for r in ads.registry_rows(camps).collect()}
    assert reg[1].nm_id == 101 and 600 not in reg


def test_spend_attribution_never_multiplies_charges(spark):
    spend = spark.createDataFrame(
        [(1, D, dt.datetime(2025, 12, 11), 11, "Баланс", Decimal("10.00"), "c"),
         (1, D, dt.datetime(2025, 12, 11), 12, "Бонусы", Decimal("3.00"), "c"),
         (1, D, dt.datetime(2025, 12, 11), 13, None, Decimal("4.00"), "c"),
         (2, D, dt.datetime(2025, 12, 11), 14, "Счёт", Decimal("5.00"), "c")],
        "advert_id bigint, date date, upd_time timestamp_ntz, upd_num bigint, payment_type string, "
        "upd_sum decimal(12,2), camp_name string")
    stats = spark.createDataFrame([(1, "кедр", D), (1, "Кедр", D), (1, "КЕДР", D)],
                                  "advert_id bigint, account string, date date")
    split = {r.account: (r.adv_spend, r.bonuses)
             for r in ads.ad_spend_split(ads.attribute_spend_daily(spend, stats)).collect()}
    assert split == {"КЕДР": (Decimal("10.00"), Decimal("3.00")), None: (Decimal("5.00"), Decimal("0.00"))}


def test_vat_extraction_cases(spark):
    name = cards.VAT_ATTRIBUTE
    ch = "array<struct<id: bigint, name: string, value: string>>"
    rows = [(1, [(1, name, '["20"]'), (2, name, '["10"]')], 1),   # repeated: first wins
            (2, [(1, "Цвет", '["red"]')], 1),                      # absent
            (3, None, 1),                                          # no list
            (4, [(1, name, "[]")], 1),                             # empty
            (5, [(1, name, '["без НДС"]')], 1),                    # not a number: no entry
            (6, [(1, name, '["20.5"]')], 1),
            (7, [(1, name, '["0"]')], 1), (7, [(1, name, '["20"]')], 2)]  # later page wins
    df = spark.createDataFrame([(nm, chars, dt.datetime(2025, 12, 1), page) for nm, chars, page in rows],
                               f"nm_id bigint, characteristics {ch}, updated_at timestamp_ntz, page_no int")
    got = {r.nm_id: (r.vat_rate, r.status) for r in cards.sync_vat(df).collect()}
    assert got == {1: (20, "ok"), 2: (0, "absent"), 3: (0, "absent"), 4: (None, "empty"), 7: (20, "ok")}
    plan = spark.createDataFrame([(1, "1", "", "x"), (2, "", "", "y"), (3, "abc", "", "z"), (4, "999", "", "w")],
                                 "row_no bigint, `Артикул` string, `НДС` string, note string")
    out = {r.row_no: (r["НДС"], r.note) for r in cards.update_plan_vat(plan, cards.sync_vat(df)).collect()}
    assert out == {1: ("20", "x"), 2: (None, "y"), 3: (None, "z"), 4: (None, "w")}


def test_approx_distinct_orders_within_bound(spark, data_root):
    ol = Tables(spark, f"{data_root}/sf0.01").order_lines
    est = {(r.account, r.month): r.est_orders for r in orders.approx_distinct_orders(ol).collect()}
    exact = {(r.account, r.month): r.n for r in ol.groupBy(F.upper("account").alias("account"),
                                                             F.date_format("date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_buyout_propensity_auc(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    cutoff = dt.date(2025, 11, 1)
    scored = orders.buyout_propensity(t.order_lines, t.sale_records, t.articles, t.product_cards, t.tariffs, cutoff)
    rows = scored.join(orders.buyout_labels(t.sale_records), "srid").collect()
    pos = [r.probability for r in rows if r.label == 1]
    neg = [r.probability for r in rows if r.label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.6
    assert scored.count() == t.order_lines.where(F.col("date") >= F.lit(cutoff)).select("srid").distinct().count()


def test_buyout_cost_on_a_rounding_boundary(spark):
    # six products sold on one day, costs summing to 10.01; three of the sales are kept
    ts = dt.datetime(2025, 12, 11)
    costs_ = [Decimal(x) for x in ("1.67", "1.67", "1.67", "1.67", "1.67", "1.66")]
    arts = articles(spark, [(i, "A", f"w{i}", "s", "b") for i in range(6)])
    sl = sales(spark, [(f"S{i}", f"r{i}", "A", i, D, ts, Decimal("100"), None, i < 3) for i in range(6)])
    cp = costs(spark, [(f"w{i}", D, c, ts) for i, c in enumerate(costs_)])
    ol = spark.createDataFrame([], "srid string, date date")
    npf = spark.createDataFrame([], "nm_id bigint, date date, net_profit decimal(12,2), sum_net_profit decimal(12,2)")
    r = pnl.buyout_profit(sl, ol, arts, cp, npf).first()
    # mean cost 10.01 / 6 times 3 buyouts is exactly 5.005
    assert (r.buyout_count, r.purchase_sales_price) == (3, Decimal("5.01"))
