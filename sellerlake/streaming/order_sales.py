"""Sales and returns joined to their orders as both feeds land.

Each side waits in Spark's state store for its partner.  Rows land up to 30 days after their date, and a sale follows
its order within 60 days; once the watermark shows that no partner can land any more, a row is forgotten.  Matches are appended to
a folder; a micro-batch replayed after a stop appends the same rows again, and readers drop repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables
from sellerlake.streaming.jobs import read_stream, run_to_completion

#: Days after its date by which a row has landed, and days between an order and its sale or return at most.
LATENESS, LONGEST_WAIT = 30, 60


def join_order_sales(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Every sale or return with each order date of its order line that lies up to 60 days before it."""
    # Dates begin at midnight, so a row that lands on its last day is within one more day of the watermark.
    delay = f"{LATENESS + 1} days"
    ordered = (orders.select(F.col("srid").alias("order_srid"), F.col("date").alias("order_date"), F.col("date").cast("timestamp").alias("ordered_at"))
               .withWatermark("ordered_at", delay))
    sold = (sales.select("sale_id", "srid", "account", "nm_id", "price_with_disc", F.col("date").alias("sale_date"), F.col("date").cast("timestamp").alias("sold_at"))
            .withWatermark("sold_at", delay))
    follows = (F.expr("srid = order_srid") & (F.col("sold_at") >= F.col("ordered_at"))
               & (F.col("sold_at") <= F.col("ordered_at") + F.expr(f"INTERVAL {LONGEST_WAIT} DAYS")))
    return sold.join(ordered, follows).select(
        "sale_id", "srid", F.when(F.col("sale_id").startswith("R"), "return").otherwise("sale").alias("kind"), "account", "nm_id",
        F.col("price_with_disc").cast("decimal(12,2)").alias("price_with_disc"), "order_date", "sale_date", F.datediff("sale_date", "order_date").alias("days"))


def stream_order_sales(spark: SparkSession, orders: str, sales: str, checkpoint: str, matches: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Join what has landed since the last run, and return all matches so far."""
    feeds = [read_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger) for path in (orders, sales)]
    joined = join_order_sales(*feeds)
    run_to_completion(joined, checkpoint, matches, lambda batch: batch.distinct(), mode="append")
    return spark.read.schema(joined.schema).parquet(matches).select(joined.columns).distinct()


def run_stream_order_sales(spark: SparkSession, folder: str) -> DataFrame:
    t, run = Tables(spark, folder), fresh_folder(spark, "order_sales")
    return stream_order_sales(spark, t.path("order_lines"), t.path("sale_records"), f"{run}/checkpoint", f"{run}/matches")


STREAM_ORDER_SALES_SQL = """
SELECT s.sale_id, s.srid, CASE WHEN s.sale_id LIKE 'R%' THEN 'return' ELSE 'sale' END AS kind, s.account, s.nm_id,
  CAST(s.price_with_disc AS DECIMAL(12,2)) AS price_with_disc, o.date AS order_date, s.date AS sale_date, CAST(s.date - o.date AS INT) AS days
FROM (SELECT DISTINCT * FROM sale_records) s JOIN (SELECT DISTINCT srid, date FROM order_lines) o
  ON o.srid = s.srid AND s.date - o.date BETWEEN 0 AND 60"""
