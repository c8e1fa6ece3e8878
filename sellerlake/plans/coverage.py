"""Which weeks and days of the landed feeds are missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions import as_date
from sellerlake.plans.settlements import settlements
from sellerlake.sources.tables import Tables

FIRST_DAY, LAST_DAY = dt.date(2025, 6, 2), dt.date(2025, 12, 28)


def _gaps(accounts: DataFrame, arrived: DataFrame, feed: str, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Unbroken runs of periods of ``days`` days for which ``arrived`` (account, day) has no row."""
    period = F.floor(F.datediff("day", F.lit(first)) / days).cast("int")
    number = (last - first).days // days + 1
    there = arrived.where(F.col("day").between(F.lit(first), F.lit(last))).select("account", period.alias("period")).distinct()
    missing = (accounts.select("account", F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias("period"))
               .join(there, ["account", "period"], "left_anti"))
    # Within a run, period minus rank is constant.
    run = F.col("period") - F.row_number().over(Window.partitionBy("account").orderBy("period"))
    return (missing.withColumn("run", run).groupBy("account", "run")
            .agg(F.min("period").alias("a"), F.max("period").alias("b"), F.count("*").cast("int").alias("periods"))
            .select(F.lit(feed).alias("feed"), "account", F.date_add(F.lit(first), F.col("a") * days).alias("gap_start"),
                    F.date_add(F.lit(first), F.col("b") * days + (days - 1)).alias("gap_end"), "periods"))


def missing_loads(settlement_lines: DataFrame, funnel_items: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Runs of settlement weeks and funnel days that never arrived, per account.

    Every account of either feed is checked in both.  Error pages name an account but are no arrival.
    """
    first, last = as_date(first), as_date(last)
    accounts = (settlement_lines.select(F.upper("account").alias("account"))
                .union(funnel_items.select(F.upper("account"))).distinct())
    weeks = settlements(settlement_lines, ["account", "date_from"]).select(F.upper("account").alias("account"), F.col("date_from").alias("day"))
    days = funnel_items.where("report = 'daily'").select(
        F.upper("account").alias("account"), F.col("statistic.selected.period.end").try_cast("date").alias("day"))
    return _gaps(accounts, weeks, "settlements", first, last, 7).unionByName(_gaps(accounts, days, "funnel", first, last, 1))


def run_missing_loads(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return missing_loads(tables.settlement_lines, tables.funnel_items)
