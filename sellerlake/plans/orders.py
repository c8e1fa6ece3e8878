"""Order feed analytics: distinct orders and the buyout propensity model."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import account_key, year_month
from sellerlake.plans.pnl import latest_orders, tariff_rates
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables


#: log2 of the registers in a sketch of order ids.
SKETCH_BITS = 12


def distinct_orders(order_lines: DataFrame) -> DataFrame:
    """Exact number of distinct customer orders per account (text exact).

    Spark plans the distinct count as two aggregations, first by (account, order),
    so a large account is spread over many tasks.
    """
    return order_lines.groupBy("account").agg(F.count_distinct("order_id").alias("orders"))


def approx_distinct_orders(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per upper-cased account and ``YYYY-MM`` month.

    HyperLogLog++ sketches of fixed size per group are merged across tasks; at
    ``rsd = 0.01`` the estimate is within a few percent even for the largest group.
    """
    return (order_lines.groupBy(account_key("account").alias("account"), year_month("date").alias("month"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("est_orders")))


def store_order_sketches(order_lines: DataFrame, target: str) -> DataFrame:
    """Store one HyperLogLog sketch of order ids per upper-cased account and day: at most 4 KB, however many orders."""
    (order_lines.groupBy(account_key("account").alias("account"), "date").agg(F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"))
     .write.mode("overwrite").parquet(target))
    return order_lines.sparkSession.read.parquet(target)


def distinct_orders_any_span(sketches: DataFrame, spans: Sequence[int], first_end: dt.date, last_end: dt.date) -> DataFrame:
    """Estimated distinct orders per account for every span of ``spans`` days that ends between the given days.

    Sketches of the days in a span are merged, so an order seen on several days counts once; the orders themselves are not read.
    The standard error is under 2 %."""
    span = sketches.select("account", "date", "orders", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    ends = F.sequence(F.greatest("date", F.lit(first_end)), F.least(F.date_add("date", F.col("span_days") - 1), F.lit(last_end)))
    inside = (F.col("date") <= F.lit(last_end)) & (F.date_add("date", F.col("span_days") - 1) >= F.lit(first_end))
    return (span.where(inside).select("account", "orders", "span_days", F.explode(ends).alias("span_end"))
            .groupBy("account", "span_end", "span_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("double").alias("est_orders")))


def buyout_labels(sale_records: DataFrame) -> DataFrame:
    """Per order line: 1 when every sale record is a realization, 0 when any is a return."""
    flags = sale_records.where(F.col("is_realization").isNotNull()).groupBy("srid").agg(
        F.max(F.when(~F.col("is_realization"), 1).otherwise(0)).alias("_ret"))
    return flags.select("srid", (1 - F.col("_ret")).cast("int").alias("label"))


#: What the propensity model knows about an order line.
BUYOUT_FEATURES = ("nm_id", "subject_name", "brand", "rate", "account", "warehouse_name")


def _order_features(order_lines: DataFrame, articles: DataFrame, cards: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each order line's latest version with its product's category, brand and tariff rate (whole percent)."""
    orders = latest_orders(order_lines, ["nm_id", "account", "warehouse_name", "date"]).drop("last_change_date")
    rates = tariff_rates(tariffs).groupBy("subject_name").agg(F.round(F.avg("rate")).cast("int").alias("rate"))
    products = (articles.groupBy("nm_id").agg(F.min("subject_name").alias("subject_name"))
                .join(cards.groupBy("nm_id").agg(F.min("brand").alias("brand")), "nm_id", "full")
                .join(rates, "subject_name", "left"))
    return orders.join(products, "nm_id", "left").withColumn("account", account_key("account"))


def buyout_propensity(order_lines: DataFrame, sale_records: DataFrame, articles: DataFrame, cards: DataFrame,
                      tariffs: DataFrame, cutoff: dt.date, prior_weight: float = 20.0) -> DataFrame:
    """Probability that each order line dated on or after ``cutoff`` is kept by the customer.

    Trained only on order lines before ``cutoff`` with known outcomes: smoothed buyout
    rates per value of every feature, combined by naive-Bayes log-odds on top of the
    overall rate.  One aggregation over the training rows gives all rates; they are stored,
    so that Spark knows their size when it joins them back.  Scoring reads no sale
    records of the scored order lines.
    """
    spark = order_lines.sparkSession
    orders = _order_features(order_lines, articles, cards, tariffs)
    train = orders.where(F.col("date") < F.lit(cutoff)).join(buyout_labels(sale_records), "srid")
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in BUYOUT_FEATURES]
    everything = F.struct(F.lit("all").alias("feature"), F.lit("").alias("value"))
    stored = fresh_folder(spark, "buyout_rates")
    (train.select("label", F.explode(F.array(everything, *values)).alias("x")).groupBy("x.feature", "x.value")
     .agg(F.sum("label").alias("kept"), F.count("*").alias("n")).write.parquet(stored))
    rates = spark.read.parquet(stored)

    overall = rates.where("feature = 'all'").first()  # one number; absent without training rows
    p0 = min(max(overall.kept / overall.n, 1e-4), 1 - 1e-4) if overall else 0.5
    base = math.log(p0 / (1 - p0))
    p = (F.col("kept") + prior_weight * p0) / (F.col("n") + prior_weight)
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    scored, total = orders.where(F.col("date") >= F.lit(cutoff)), F.lit(base)
    for feature in BUYOUT_FEATURES:
        own = rates.where(F.col("feature") == feature).select(
            F.col("value").alias(f"_{feature}"), (F.log(p / (1 - p)) - base).alias(f"_odds_{feature}"))
        scored = scored.join(own, F.col(feature).cast("string") == F.col(f"_{feature}"), "left")
        total = total + F.coalesce(f"_odds_{feature}", F.lit(0.0))
    return scored.select("srid", (1 / (1 + F.exp(-total))).alias("probability"))


def bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much oftener than by chance (``lift``)."""
    baskets = order_lines.select("order_id", "nm_id").distinct()
    total = order_lines.select("order_id").distinct().count()
    sizes = baskets.groupBy("nm_id").agg(F.count("*").alias("orders"))
    pairs = (baskets.withColumnRenamed("nm_id", "nm_a").join(baskets.withColumnRenamed("nm_id", "nm_b"), "order_id")
             .where("nm_a < nm_b").groupBy("nm_a", "nm_b").agg(F.count("*").alias("together")))
    return (pairs.join(sizes.toDF("nm_a", "orders_a"), "nm_a").join(sizes.toDF("nm_b", "orders_b"), "nm_b")
            .select("nm_a", "nm_b", "together", "orders_a", "orders_b",
                    ((F.col("together") * total).cast("double") / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


PROPENSITY_CUTOFF = dt.date(2025, 11, 1)


def run_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_orders(Tables(spark, folder).order_lines)


def run_approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_orders(Tables(spark, folder).order_lines)


def run_buyout_propensity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return buyout_propensity(t.order_lines, t.sale_records, t.articles, t.product_cards, t.tariffs, PROPENSITY_CUTOFF)


def run_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(Tables(spark, folder).order_lines)


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, nm_id FROM order_lines), n AS (SELECT nm_id, COUNT(*) AS orders FROM b GROUP BY nm_id),
p AS (SELECT x.nm_id AS nm_a, y.nm_id AS nm_b, COUNT(*) AS together FROM b x JOIN b y USING (order_id) WHERE x.nm_id < y.nm_id GROUP BY 1, 2)
SELECT nm_a, nm_b, together, a.orders AS orders_a, z.orders AS orders_b,
  CAST(together * (SELECT COUNT(DISTINCT order_id) FROM order_lines) AS DOUBLE) / (a.orders * z.orders) AS lift
FROM p JOIN n a ON a.nm_id = nm_a JOIN n z ON z.nm_id = nm_b"""

DISTINCT_ORDERS_SQL = "SELECT account, COUNT(DISTINCT order_id) AS orders FROM order_lines GROUP BY account"

APPROX_DISTINCT_ORDERS_EXACT_SQL = """
SELECT upper(account) AS account, strftime(date, '%Y-%m') AS month, COUNT(DISTINCT order_id) AS exact_orders
FROM order_lines GROUP BY 1, 2"""


def run_distinct_orders_any_span(spark: SparkSession, folder: str) -> DataFrame:
    stored = store_order_sketches(Tables(spark, folder).order_lines, fresh_folder(spark, "order_sketches"))
    return distinct_orders_any_span(stored, (7, 28, 90), dt.date(2025, 6, 2), dt.date(2025, 12, 28))
