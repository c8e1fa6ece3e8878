"""Every query with a reference SQL statement gives the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from sellerlake.plans import  funnel, pnl, settlements
from tests.conftest import duck_for
from tests.helpers import assert_same


def test_tariff_load_matches_sql_and_rejects_repeats(spark, data_root):
    from sellerlake.operators.tables import DuplicateKeyError
    path = f"{data_root}/sf0.001"
    assert_same(pnl.run_load_tariffs(spark, path), duck_for(path), pnl.LOAD_TARIFFS_SQL)
    odd = f"{data_root}/odd"
    if os.path.isdir(odd):
        # the odd tables repeat a (subject_name, date_from) key
        with pytest.raises(DuplicateKeyError):
            pnl.run_load_tariffs(spark, odd)


def test_funnel_rollup_matches_sql(spark, data_root):
    path = f"{data_root}/sf0.01"
    report = funnel.run_report_funnel_month(spark, path)
    rollup = report.drop("row_no", "updated_at")
    assert_same(rollup, duck_for(path), funnel.REPORT_FUNNEL_MONTH_ROLLUP_SQL)


@pytest.mark.parametrize("run, sql, order", [
    (funnel.run_report_funnel_ytd, funnel.REPORT_FUNNEL_YTD_ROWS_SQL, None),
    (settlements.run_report_payout, settlements.REPORT_PAYOUT_ROWS_SQL, None),
    (pnl.run_report_pnl, pnl.REPORT_PNL_ROWS_SQL, ("date", "account")),
], ids=["report_funnel_ytd", "report_payout", "report_pnl"])
def test_published_reports_match_sql(spark, data_root, run, sql, order):
    path = f"{data_root}/sf0.01"
    report = run(spark, path)
    assert report.select("updated_at").distinct().count() == 1
    rows = report.drop("updated_at")
    if order is not None:
        numbered = sorted(rows.collect(), key=lambda r: r.row_no)
        keys = [tuple(getattr(r, c) for c in order) for r in numbered]
        assert keys == sorted(keys, key=lambda k: tuple((v is None, v) for v in k))
        assert [r.row_no for r in numbered] == list(range(1, len(numbered) + 1))
        rows = rows.drop("row_no")
    assert_same(rows, duck_for(path), sql)


@pytest.mark.parametrize("run, sql", [
    (funnel.run_load_funnel_daily, funnel.LOAD_FUNNEL_DAILY_SQL),
    (settlements.run_load_settlements, settlements.LOAD_SETTLEMENTS_SQL),
    (funnel.run_upsert_funnel_batch, funnel.UPSERT_FUNNEL_BATCH_SQL),
], ids=["load_funnel_daily", "load_settlements", "upsert_funnel_batch"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, run, sql):
    path = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(run(spark, path), duck_for(path), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
