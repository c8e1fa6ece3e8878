"""Alerts for order lines that are neither sold, returned nor cancelled in time, from the order and sales feeds as streams.

What is known of an order line is a summary of two parts: its latest version, and the earliest day that closed it.  Summaries
merge in any order, so a row may land whenever it likes.  Spark's state store keeps the summary of lines that landed within
the last weeks and forgets it afterwards; what it held is in the changelog, where a line that lands again much later is merged
with it.  A micro-batch replayed after a stop appends the same summaries again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import account_key, as_date
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables
from sellerlake.streaming.jobs import read_stream, run_to_completion

#: Days that an order line may stay open, and the last day for which alerts are due.
DAYS_OPEN, AS_OF = 14, dt.date(2025, 12, 28)
#: Order lines are forgotten once the month in which they landed and this delay have passed.
LANDING_SPAN, LANDING_DELAY = "30 days", "7 days"
SUMMARY = "srid string, latest struct<changed timestamp_ntz, order_date date, account string, nm_id bigint>, closed date"


def order_events(orders: DataFrame) -> DataFrame:
    """An order row as a version of its line, and as its closing where it is a cancellation."""
    changed = F.col("last_change_date").cast("timestamp_ntz")
    version = F.struct(changed.alias("changed"), F.col("date").alias("order_date"), account_key("account").alias("account"), F.col("nm_id").cast("bigint").alias("nm_id"))
    return orders.select("srid", version.alias("latest"), F.when(F.col("is_cancel"), changed.cast("date")).alias("closed"), "landed_at")


def sale_events(sales: DataFrame, latest) -> DataFrame:
    """A sale or return as the closing of its order line."""
    return sales.select("srid", F.lit(None).cast(latest).alias("latest"), F.col("date").alias("closed"), "landed_at")


def _merged(events: DataFrame, *keys) -> DataFrame:
    return events.groupBy("srid", *keys).agg(F.max("latest").alias("latest"), F.min("closed").alias("closed"))


def overdue(summaries: DataFrame, as_of=AS_OF, days: int = DAYS_OPEN) -> DataFrame:
    """One alert per order line that was still open ``days`` days after its order, due by ``as_of``."""
    due = F.date_add("latest.order_date", days)
    return (_merged(summaries).where((due <= F.lit(as_date(as_of))) & (F.col("closed").isNull() | (F.col("closed") > due)))
            .select("srid", "latest.account", "latest.nm_id", "latest.order_date", due.alias("alert_date")))


def stream_overdue_orders(spark: SparkSession, orders: str, sales: str, checkpoint: str, changelog: str,
                          as_of=AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has landed since the last run, and return the alerts that stand now."""
    ordered, sold = [read_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)
                     .withColumn("landed_at", F.col("_metadata.file_modification_time")) for path in (orders, sales)]
    versions = order_events(ordered)
    events = versions.unionByName(sale_events(sold, versions.schema["latest"].dataType)).withWatermark("landed_at", LANDING_DELAY)
    summaries = _merged(events, F.window("landed_at", LANDING_SPAN)).select("srid", "latest", "closed")
    run_to_completion(summaries, checkpoint, changelog)
    return overdue(spark.read.schema(SUMMARY).parquet(changelog), as_of)


def run_stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    t, run = Tables(spark, folder), fresh_folder(spark, "overdue_orders")
    return stream_overdue_orders(spark, t.path("order_lines"), t.path("sale_records"), f"{run}/checkpoint", f"{run}/summaries")


STREAM_OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT srid, arg_max(upper(account), last_change_date) AS account, arg_max(nm_id, last_change_date) AS nm_id,
    arg_max(date, last_change_date) AS order_date, MIN(CAST(last_change_date AS DATE)) FILTER (is_cancel) AS cancelled FROM order_lines GROUP BY srid),
s AS (SELECT srid, MIN(date) AS sold FROM sale_records GROUP BY srid)
SELECT srid, account, nm_id, order_date, order_date + 14 AS alert_date FROM o LEFT JOIN s USING (srid)
WHERE order_date + 14 <= DATE '2025-12-28' AND COALESCE(LEAST(cancelled, sold), DATE '9999-12-31') > order_date + 14"""
