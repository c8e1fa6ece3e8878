"""The nightly refresh: load every stored table, then publish every report from the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import as_date
from sellerlake.plans import ads, funnel, pnl, settlements
from sellerlake.schemas import PNL_FLAT_SCHEMA, PNL_TARIFF_SCHEMA
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables

log = logging.getLogger(__name__)


def refresh_warehouse(spark: SparkSession, t: Tables, warehouse: str, as_of) -> DataFrame:
    """Run every load and report under ``warehouse``; one row per step with its rows and last date.

    Loads are upserts and reports replace themselves, so a rerun leaves the same tables.  A step that
    fails is recorded as such, and the steps that do not need its table go on.
    """
    as_of, stored = as_date(as_of), {}

    def at(name: str) -> str:
        return f"{warehouse}/{name}"

    def funnel_daily() -> DataFrame:
        table = funnel.funnel_daily_table(spark, at("funnel_daily"))
        table.upsert(funnel.funnel_daily_all(t.funnel_items), check_keys=False)
        return table.read()

    def profit(name: str, rows: DataFrame, schema, days: int) -> DataFrame:
        return pnl.store_pnl(spark, rows, at(name), schema, as_of, days)

    steps = {
        "funnel_daily": funnel_daily,
        "load_funnel_month": lambda: funnel.load_funnel_month(spark, t.funnel_items, at("funnel_month"), as_of),
        "load_settlements": lambda: settlements.load_settlements(
            spark, t.settlement_lines, at("fin_reports_full"), at("settlement_penalty_summary")),
        "load_tariffs": lambda: pnl.load_tariffs(spark, t.tariffs, at("individual_conditions")),
        "load_campaign_registry": lambda: ads.load_campaign_registry(spark, t.campaigns, at("advert_general_info")),
        "load_pnl_flat_rate": lambda: profit("conditions_calculation_flat", pnl.pnl_flat_rate(
            t, as_of, 28, funnel_daily=stored["funnel_daily"]), PNL_FLAT_SCHEMA, 28),
        "load_pnl_tariff": lambda: profit("conditions_calculation_tariff", pnl.pnl_tariff(t, as_of, 28), PNL_TARIFF_SCHEMA, 28),
        "load_pnl_rollup": lambda: profit("conditions_calculation", pnl.pnl_rollup(
            pnl.product_days(t), as_of, 30), PNL_FLAT_SCHEMA, 30),
        "report_funnel_month": lambda: funnel.report_funnel_month(spark, stored["funnel_daily"], at("report_funnel_month")),
        "report_funnel_ytd": lambda: funnel.report_funnel_ytd(spark, stored["load_funnel_month"], at("report_funnel_ytd"), as_of),
        "report_payout": lambda: settlements.report_payout(
            spark, stored["load_settlements"], settlements.SINCE, at("report_payout")),
        "report_pnl": lambda: pnl.report_pnl(stored["load_pnl_flat_rate"], pnl.REPORT_SINCE, at("report_pnl"), spark),
    }
    done = []
    for name, step in steps.items():
        try:
            rows = step()
            day = next((F.max(c) for c in ("date", "date_from") if c in rows.columns), F.lit(None).cast("date"))
            number, last = rows.agg(F.count("*"), day).first()
            stored[name] = rows
            done.append((name, "ok", number, last))
        except Exception:
            log.exception("%s failed", name)
            done.append((name, "failed", 0, None))
    return spark.createDataFrame(done, "name string, status string, rows bigint, last_date date")


def run_refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_warehouse(spark, Tables(spark, folder), fresh_folder(spark, "nightly"), pnl.AS_OF)
