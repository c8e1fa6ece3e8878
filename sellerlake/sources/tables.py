"""Access to the landed and warehouse tables of one data folder.

Each table is a Parquet dataset named ``<folder>/<name>.parquet``.  Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables a seller's data folder holds.
TABLE_NAMES = (
    "settlement_lines", "funnel_items", "order_lines", "sale_records", "product_cards",
    "articles", "cost_prices", "net_profits", "tariffs", "campaigns", "campaign_stats",
    "ad_spend",
)


class Tables:
    """Lazy readers for the tables under one folder, e.g. ``Tables(spark, path).ad_spend``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)


def scan_table(spark: SparkSession, source: str | dict, columns=None, where=None) -> DataFrame:
    """Read a warehouse table: a Parquet path, or a JDBC source given as options.

    JDBC reads are split by ``partitionColumn`` / ``lowerBound`` / ``upperBound`` /
    ``numPartitions`` when given, so each executor reads its own key range.
    ``columns`` and ``where`` are applied lazily and reach the scan.
    """
    if isinstance(source, dict):
        df = spark.read.format("jdbc").options(**source).load()
    else:
        df = spark.read.parquet(source)
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def read_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """Negotiated tariffs from a CSV file with a header row, or from Parquet.

    Every CSV field is read as text so that rates keep their decimal comma; the
    other columns are typed here.
    """
    if path.lower().endswith(".csv"):
        from pyspark.sql import functions as F
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select(
            F.col("subject_name"), F.col("fbo_individual_conditions").try_cast("bigint").alias(
                "fbo_individual_conditions"),
            F.col("fbs_individual_conditions"), F.col("date_from").try_cast("date").alias("date_from"))
    return spark.read.parquet(path)
