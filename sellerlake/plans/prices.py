"""Prices and commissions that hold from one day until the next change.

Tariffs and purchase prices are known for the days on which they were set.  An order is charged the tariff in
force on its day (an interval join), and a sale is given the last purchase price known by then (an as-of join).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions import as_date
from sellerlake.plans.pnl import (_ONE_COST, _ORDERS, _RATE, ATTACH_ARTICLE_SQL, TAX, latest_orders, one_cost_per_code,
                                  sales_with_article, tariff_rates)
from sellerlake.sources.tables import Tables

AS_OF = dt.date(2025, 12, 28)
ORDERS_SINCE = dt.date(2025, 12, 1)


def tariff_periods(tariffs: DataFrame) -> DataFrame:
    """subject_name, tariff_from, tariff_until (exclusive, null for the last) and rate of every tariff.

    Rows that repeat a category and start are one tariff with their highest readable rate."""
    starts = tariff_rates(tariffs).groupBy("subject_name", F.col("date_from").alias("tariff_from")).agg(F.max("rate").alias("rate"))
    following = F.lead("tariff_from").over(Window.partitionBy("subject_name").orderBy("tariff_from"))
    return starts.withColumn("tariff_until", following)


def order_commission(order_lines: DataFrame, articles: DataFrame, tariffs: DataFrame) -> DataFrame:
    """The commission due on every order under the tariff in force on its day, per category of its product."""
    categories = articles.select("nm_id", "subject_name").distinct()
    orders = latest_orders(order_lines).join(categories, "nm_id", "left")
    periods = tariff_periods(tariffs).withColumnRenamed("subject_name", "_subject")
    in_force = ((F.col("subject_name") == F.col("_subject")) & (F.col("date") >= F.col("tariff_from"))
                & (F.col("tariff_until").isNull() | (F.col("date") < F.col("tariff_until"))))
    hundredth = F.lit(Decimal("0.01")).cast("decimal(3,2)")
    return orders.join(periods, in_force, "left").select(
        "srid", "subject_name", F.col("date").alias("order_date"), F.col("price_with_disc").alias("price"), "tariff_from", "rate",
        F.round(F.col("price_with_disc") * F.col("rate") * hundredth, 2).cast("decimal(12,2)").alias("commission"))


def last_known_costs(days: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """For every seller code and day of ``days``: the latest purchase price up to that day, and its date.

    ``days`` has distinct (local_vendor_code, date), so a code has two rows a day at most on the time line, however
    many sales it has."""
    known = one_cost_per_code(cost_prices).where(F.col("purchase_price").isNotNull() & F.col("local_vendor_code").isNotNull())
    known = known.withColumn("price", F.struct("purchase_price", F.col("date").alias("price_date"))).drop("purchase_price")
    so_far = Window.partitionBy("local_vendor_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    line = days.withColumn("_asked", F.lit(True)).join(known, ["local_vendor_code", "date"], "full")
    return (line.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("_asked")
            .select("local_vendor_code", "date", "price.purchase_price", "price.price_date"))


def attach_last_known_cost(sale_records: DataFrame, articles: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """Realized sales with their product's seller code, the last purchase price known by the day of sale, and its age."""
    sales = sales_with_article(sale_records, articles).where(F.col("is_realization").eqNullSafe(True))
    days = sales.where("local_vendor_code is not null").select("local_vendor_code", "date").distinct()
    return (sales.join(last_known_costs(days, cost_prices), ["local_vendor_code", "date"], "left")
            .select("sale_id", "date", "account", "local_vendor_code", "price_with_disc", "purchase_price", "price_date",
                    F.datediff("date", "price_date").alias("age_days")))


def price_floor(articles: DataFrame, cost_prices: DataFrame, tariffs: DataFrame, order_lines: DataFrame,
                as_of=AS_OF, since=ORDERS_SINCE, tax: int = TAX) -> DataFrame:
    """The lowest price that covers each product's purchase cost, tax and commission, and the orders since ``since`` below it.

    The dearest of a product's seller codes and categories counts.  ``loss`` is what the orders below the floor lack."""
    as_of, since = as_date(as_of), as_date(since)
    day = F.lit(as_of)
    codes = articles.where("local_vendor_code is not null").select("local_vendor_code").distinct().withColumn("date", day)
    costs = (articles.select("nm_id", "local_vendor_code").join(last_known_costs(codes, cost_prices), "local_vendor_code")
             .groupBy("nm_id").agg(F.max("purchase_price").alias("cost")))
    in_force = (F.col("tariff_from") <= day) & (F.col("tariff_until").isNull() | (F.col("tariff_until") > day))
    rates = (articles.select("nm_id", "subject_name").join(tariff_periods(tariffs).where(in_force), "subject_name")
             .groupBy("nm_id").agg(F.max("rate").alias("rate")))
    keep = (F.lit(100 - tax).cast("decimal(5,0)") - F.col("rate")) * F.lit(Decimal("0.01")).cast("decimal(3,2)")
    # In whole cents and millionths, so that the division rounds up exactly.
    cents, kept = ((c * 10 ** digits).cast("decimal(20,0)") for c, digits in ((F.col("cost"), 8), (keep, 6)))
    floor = F.when(keep > 0, F.call_function("div", cents + kept - 1, kept).cast("decimal(20,0)") * F.lit(Decimal("0.01")))
    floors = (articles.select("nm_id").distinct().join(costs, "nm_id", "left").join(rates, "nm_id", "left")
              .select("nm_id", "cost", "rate", keep.alias("keep"), floor.try_cast("decimal(12,2)").alias("floor_price")))

    orders = latest_orders(order_lines, ["nm_id", "date", "price_with_disc", "is_cancel"])
    recent = orders.where(F.col("date").between(F.lit(since), day) & F.col("price_with_disc").isNotNull() & ~F.col("is_cancel"))
    below = F.col("price_with_disc") < F.col("floor_price")
    lack = F.sum(F.when(below, F.col("cost") - F.col("price_with_disc") * F.col("keep")))
    sold = (recent.join(floors, "nm_id").groupBy("nm_id")
            .agg(F.count("*").alias("orders"), F.count_if(below).alias("orders_below"), F.round(lack, 2).alias("loss")))
    known = F.col("floor_price").isNotNull()
    return floors.join(sold, "nm_id", "left").select(
        "nm_id", "cost", "rate", "floor_price", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.when(known, F.coalesce("orders_below", F.lit(0))).cast("bigint").alias("orders_below"),
        F.when(known, F.coalesce("loss", F.lit(0))).cast("decimal(18,2)").alias("loss"))


def run_order_commission(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_commission(t.order_lines, t.articles, t.tariffs)


def run_attach_last_known_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attach_last_known_cost(t.sale_records, t.articles, t.cost_prices)


def run_price_floor(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return price_floor(t.articles, t.cost_prices, t.tariffs, t.order_lines)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

ORDER_COMMISSION_SQL = f"""
WITH p AS (SELECT subject_name, date_from, MAX({_RATE}) AS rate FROM tariffs GROUP BY 1, 2),
o AS (SELECT o.srid, o.date, o.price_with_disc, a.subject_name FROM {_ORDERS} o
  LEFT JOIN (SELECT DISTINCT nm_id, subject_name FROM articles) a ON a.nm_id = o.nm_id)
SELECT o.srid, o.subject_name, o.date AS order_date, o.price_with_disc AS price, p.date_from AS tariff_from, p.rate,
  CAST(round(CAST(o.price_with_disc AS DECIMAL(12,2)) * p.rate * 0.01, 2) AS DECIMAL(12,2)) AS commission
FROM o ASOF LEFT JOIN p ON p.subject_name = o.subject_name AND o.date >= p.date_from"""

ATTACH_LAST_KNOWN_COST_SQL = f"""
SELECT s.sale_id, s.date, s.account, s.local_vendor_code, s.price_with_disc, c.purchase_price, c.date AS price_date,
  CAST(s.date - c.date AS INT) AS age_days
FROM (SELECT * FROM ({ATTACH_ARTICLE_SQL}) WHERE is_realization IS TRUE) s
ASOF LEFT JOIN (SELECT * FROM {_ONE_COST} WHERE purchase_price IS NOT NULL) c
  ON c.local_vendor_code = s.local_vendor_code AND s.date >= c.date"""
