"""Settlement typing, dedup, payouts and the overflow audit on hand-built lines."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.plans import settlements as st
from sellerlake.sources.tables import Tables

LINE = ("account string, fetched_at timestamp_ntz, page_no int, line_pos int, errors string, "
        "realizationreport_id bigint, rrd_id bigint, srid string, date_from string, doc_type_name string, "
        "ppvz_for_pay double, delivery_rub double, penalty double, deduction double, bonus_type_name string, "
        "order_dt string, is_kgvp_v2 double, commission_percent double, payment_processing string, "
        "quantity bigint, subject_name string, retail_amount double")

T0 = dt.datetime(2025, 12, 8, 9)


def line(rrd, doc="Продажа", pay=100.0, delivery=None, penalty=None, deduction=None, reason=None,
         fetched=T0, pos=0, srid="s1", errors=None, order_dt="2025-12-01T10:00:00Z", kgvp=1.0,
         commission=10.0, processing=None, account="A", week="2025-12-01"):
    return (account, fetched, 1, pos, errors, 7, rrd, srid, week, doc, pay, delivery, penalty, deduction, reason,
            order_dt, kgvp, commission, processing, 1, "Футболки", pay)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE)


def test_typing_and_last_arrival(spark):
    rows = [line(1, pay=100.0, order_dt="2025-12-01T10:00:00+03:00", kgvp=0.5),
            line(1, pay=120.0, fetched=T0 + dt.timedelta(days=7)),        # trailing reload wins
            line(2, srid=None, doc="", pay=None, penalty=50.0, order_dt="", kgvp=float("nan"),
                 commission=float("nan")),
            line(2, srid=None, doc="", pay=None, penalty=50.0, order_dt="", kgvp=float("nan"),
                 commission=float("nan")),                               # exact repeat, NULL srid
            line(3, errors="too many requests", pay=None)]                 # error page, made up for the test
    got = {r.rrd_id: r for r in st.settlements(lines(spark, rows)).collect()}
    assert set(got) == {1, 2}
    assert got[1].ppvz_for_pay == Decimal("120.00")
    assert got[1].order_dt == dt.datetime(2025, 12, 1, 10, 0)
    assert got[2].order_dt is None and got[2].is_kgvp_v2 is None and got[2].commission_percent is None
    one = st.settlements(lines(spark, rows[:1])).first()
    assert one.is_kgvp_v2 is True and one.date_from == dt.date(2025, 12, 1)


def test_large_percentages_are_kept(spark):
    out = st.settlements(lines(spark, [line(1, commission=1234.5)])).first()
    assert out.commission_percent == Decimal("1234.50")


def test_line_that_gets_its_week_later_is_stored_once(spark, scratch):
    blank, filled = line(1, week=""), line(1, week="2025-12-01", fetched=T0 + dt.timedelta(days=7))
    other = line(2, week="2025-11-24")
    for name, batches in {"filled": ([blank, other], [filled]), "blanked": ([filled, other], [blank])}.items():
        for batch in batches:
            stored = st.load_settlements(spark, lines(spark, batch), f"{scratch}/{name}")
        got = {r.rrd_id: r.date_from for r in stored.collect()}
        assert stored.count() == 2
        assert got == {1: dt.date(2025, 12, 1) if name == "filled" else None, 2: dt.date(2025, 11, 24)}


def test_outcome_of_every_order_line(spark):
    day, orders = dt.date(2025, 12, 1), "srid string, last_change_date timestamp_ntz, account string, nm_id long, date date, price_with_disc decimal(12,2), is_cancel boolean"
    landed = spark.createDataFrame([(s, T0, "кедр", 1, day, Decimal(5), s in "cd") for s in "abcd"] + [("a", T0 - dt.timedelta(days=1), "x", 2, day, None, True)], orders)
    sales = spark.createDataFrame([("S1", "a", day), ("R1", "b", day + dt.timedelta(days=3)), ("S2", "b", day), ("S3", "d", day)], "sale_id string, srid string, date date")
    stored = st.settlements(lines(spark, [line(1, srid="b", pay=100.0), line(2, srid="b", doc="Возврат", pay=100.0, delivery=7.0)]))
    got = {r.srid: (r.account, r.outcome, r.outcome_date, r.settled) for r in st.order_outcomes(landed, sales, stored).collect()}
    assert got == {"a": ("КЕДР", "bought", day, None), "b": ("КЕДР", "returned", day + dt.timedelta(days=3), Decimal("-7.00")),
                   "c": ("КЕДР", "cancelled", None, None), "d": ("КЕДР", "bought", day, None)}


def test_largest_discount_keeps_ties(spark):
    stored = st.settlements(lines(spark, [line(1), line(2), line(3), line(4)]).withColumn(
        "cashback_discount", F.element_at(F.array(*map(F.lit, (1.0, 9.0, 9.0, None))), F.col("rrd_id").cast("int"))))
    assert {r.rrd_id for r in st.rows_at_largest_discount(stored).collect()} == {2, 3}


def test_payout_rules(spark):
    rows = [line(1, pay=1000.0), line(2, doc="Возврат", pay=100.0), line(3, doc="", pay=None, delivery=50.0),
            line(4, doc="", pay=None, penalty=10.0), line(5, doc="", pay=None, deduction=200.0,
                                                          reason="ПОГАШЕНИЕ ЗАЙМА"),
            line(6, doc="", pay=None, deduction=30.0, reason="заем"),
            # a week with returns only: the missing sale sum makes to_pay NULL, reported as 0
            line(7, doc="Возврат", pay=10.0, week="2025-11-24", delivery=1.0, penalty=1.0, deduction=1.0)]
    stored = st.settlements(lines(spark, rows))
    got = {r.date_from.isoformat(): r for r in st.payout_by_account(stored, dt.date(2025, 6, 1)).collect()}
    assert got["2025-12-01"].to_pay == Decimal("1000") - 100 - 50 - 10 - 230
    assert got["2025-12-01"].credit == Decimal("200.00")
    assert got["2025-11-24"].to_pay == 0 and got["2025-11-24"].credit == 0


def test_penalty_summary_and_shares(spark):
    rows = [line(1, pay=1000.0, delivery=100.0), line(2, doc="", pay=None, penalty=5.0, reason="Штраф"),
            line(3, doc="", pay=None, penalty=7.0, reason="Штраф"), line(4, doc="", pay=None, deduction=0.0)]
    stored = st.settlements(lines(spark, rows))
    summary = st.settlement_penalty_summary(stored).collect()
    assert [(r.bonus_type_name, r.penalty, r.lines) for r in summary] == [("Штраф", Decimal("12.00"), 2)]
    share = st.logistics_cost_share(stored).first()
    assert share.share == 0.1


def brute_force_audit(rows, columns, limit=999.99):
    ordered = sorted((r for r in rows if r["errors"] is None),
                     key=lambda r: (r["fetched_at"], r["page_no"], r["line_pos"]))
    out = {}
    for c in columns:
        vals = []
        for r in ordered:
            v = r.get(c)
            if v is None:
                continue
            if isinstance(v, str):
                try:
                    v = float(v.strip().replace(",", "."))
                except ValueError:
                    continue
            v = float(v)
            if math.isnan(v):
                continue
            if v > limit:
                vals.append(v)
        if vals:
            out[c] = (len(vals), max(vals), vals[:5])
    return out


def test_overflow_audit_matches_brute_force(spark):
    # invented values, including text, a decimal comma, NaN and negatives
    rows = [line(i, pos=i, commission=c, processing=p, delivery=d)
            for i, (c, p, d) in enumerate([(999.99, "1000,5", -5000.0), (1000.0, "текст", 2000.0),
                                           (float("nan"), None, 1500.0), (5000.0, "20000", None),
                                           (1001.0, "999", 1e6), (1002.0, "1e4", 3000.0), (1003.0, None, 4000.0)])]
    df = lines(spark, rows)
    got = {r.column_name: (r.over_count, r.max_value, list(r.samples))
           for r in st.numeric_overflow_audit(df, ["commission_percent", "payment_processing", "delivery_rub",
                                                   "absent_column"]).collect()}
    want = brute_force_audit([r.asDict() for r in df.collect()],
                             ["commission_percent", "payment_processing", "delivery_rub"])
    assert got == want


def test_approximations_respect_their_bounds(spark, data_root):
    stored = st.settlements(Tables(spark, f"{data_root}/sf0.01").settlement_lines).cache()
    sales = stored.where((F.col("doc_type_name") == "Продажа") & F.col("subject_name").isNotNull()
                         & F.col("retail_price_withdisc_rub").isNotNull())
    values = {}
    for r in sales.select("subject_name", F.col("retail_price_withdisc_rub").cast("double").alias("v")).collect():
        values.setdefault(r.subject_name, []).append(r.v)
    for r in st.approx_price_quantiles(stored).collect():
        vs = sorted(values[r.subject_name])
        n = len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
    counts = {}
    for r in stored.where((F.col("doc_type_name") == "Продажа") & F.col("nm_id").isNotNull()).collect():
        counts[r.nm_id] = counts.get(r.nm_id, 0) + 1
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    top = st.approx_top_products(stored).collect()
    assert len(top) == min(20, len(counts))
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) or sorted(r.rank for r in top) == list(
        range(1, len(top) + 1))
    for r in top:
        assert abs(r.est_lines - counts[r.nm_id]) <= 0.001 * total
        assert counts[r.nm_id] >= c20 - 0.002 * total


def test_settlement_load_restates_trailing_weeks(spark, data_root, scratch):
    raw = Tables(spark, f"{data_root}/sf0.001").settlement_lines
    stored = st.load_settlements(spark, raw, scratch + "/fin", summaries=scratch + "/sum",
                                 as_of=dt.date(2025, 12, 29), weeks=2)
    weeks = {r.date_from for r in stored.select("date_from").distinct().collect()}
    assert weeks <= {dt.date(2025, 12, 15), dt.date(2025, 12, 22)} and weeks
    summary = st.SnapshotTable(spark, scratch + "/sum").read()
    assert {r.date_from for r in summary.collect()} <= weeks
    assert sum(r.lines for r in summary.collect()) == stored.where("penalty <> 0 or deduction <> 0").count()


def test_recent_weeks_leave_other_reports_where_they_are_read(spark):
    near, old = {"week": "2025-12-22"}, {"week": "2025-06-02"}
    later = {"fetched": T0 + dt.timedelta(days=7)}
    rows = [line(1, **near), line(1, **old, **later), line(2, **old), line(3, **near)]
    other = [(*r[:5], 8, *r[6:]) for r in (line(1, **old), line(4, **old))]  # another report
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        recent = st.landed_since(lines(spark, rows + other), dt.date(2025, 12, 15))
        assert sorted((r.realizationreport_id, r.rrd_id, r.date_from) for r in recent.collect()) == [
            (7, 1, "2025-06-02"), (7, 1, "2025-12-22"), (7, 3, "2025-12-22")]
        assert "SortMergeJoin" not in recent._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
