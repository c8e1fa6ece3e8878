"""What products really earn: settled profit per week, and negotiated tariffs against standard terms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import DOC_RETURN, DOC_SALE, year_month
from sellerlake.plans import ads, pnl
from sellerlake.plans.settlements import LOAD_SETTLEMENTS_SQL, settlements
from sellerlake.plans.sqltext import exact_mean
from sellerlake.sources.tables import Tables

SETTLED = ["nm_id", "date_from", "doc_type_name", "quantity", "retail_price_withdisc_rub", "ppvz_for_pay",
           "delivery_rub", "penalty", "deduction"]


def _week(day: str) -> Column:
    """The Monday of a day's week."""
    return F.date_trunc("week", day).cast("date").alias("week")


def _net(column: str) -> Column:
    """Sales minus returns."""
    sign = F.when(F.col("doc_type_name") == DOC_SALE, 1).when(F.col("doc_type_name") == DOC_RETURN, -1)
    return F.coalesce(F.sum(F.col(column) * sign), F.lit(0))


def weekly_unit_cost(articles: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """The mean purchase price of a product's seller codes over the priced days of each week."""
    by_code = (pnl.one_cost_per_code(cost_prices).groupBy("local_vendor_code", _week("date"))
               .agg(F.sum("purchase_price").alias("total"), F.count("purchase_price").alias("days")))
    codes = articles.select("nm_id", "local_vendor_code").distinct()
    mean = F.try_divide(F.sum("total").cast("decimal(28,4)"), F.sum("days").cast("decimal(12,0)"))
    return (codes.join(by_code, "local_vendor_code").groupBy("nm_id", "week")
            .agg(F.round(mean, 2).cast("decimal(12,2)").alias("unit_cost")))


def settled_product_profit(stored: DataFrame, unit_cost: DataFrame, spend_by_product: DataFrame, tax: int = pnl.TAX) -> DataFrame:
    """Per product and settlement week: payout less purchase cost, ads and tax.

    ``stored`` is the settlement table.  A week with ads but no settlement has a row too.  The profit
    is unknown when units were sold without any known purchase price.
    """
    def charged(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    settled = (stored.where("nm_id is not null and date_from is not null").groupBy("nm_id", _week("date_from"))
               .agg(_net("quantity").alias("units"), _net("retail_price_withdisc_rub").alias("revenue"),
                    (_net("ppvz_for_pay") - charged("delivery_rub") - charged("penalty") - charged("deduction")).alias("payout")))
    spend = spend_by_product.groupBy("nm_id", _week("date")).agg(F.sum("adv_spend").alias("ad_spend"))
    rows = settled.join(spend, ["nm_id", "week"], "full").join(unit_cost, ["nm_id", "week"], "left")
    rows = rows.select("nm_id", "week", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                       *[F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("revenue", "payout", "ad_spend")], "unit_cost")
    cost = F.when(F.col("units") == 0, F.lit(0)).otherwise(F.col("units").cast("decimal(12,0)") * F.col("unit_cost"))
    due = F.col("revenue") * F.lit(Decimal(tax) / 100).cast("decimal(4,2)")
    return rows.select("nm_id", "week", "units", "revenue", "payout", "unit_cost", "ad_spend",
                       F.round(F.col("payout") - cost - F.col("ad_spend") - due, 2).cast("decimal(18,2)").alias("profit"))


def tariff_vs_standard_terms(unit_profit: DataFrame, metrics: DataFrame, articles: DataFrame) -> DataFrame:
    """Per category and month: profit under the negotiated tariff against the marketplace's standard terms,
    over the product-days that have both.  A product listed under several categories counts in each."""
    standard = metrics.where("sum_net_profit is not null").select("nm_id", "date", "sum_net_profit")
    products = (unit_profit.where("profit is not null").join(standard, ["nm_id", "date"])
                .groupBy("nm_id", year_month("date").alias("month"))
                .agg(F.count("*").alias("days"), F.sum("profit").alias("negotiated"), F.sum("sum_net_profit").alias("standard")))
    subjects = articles.select("nm_id", "subject_name").distinct()
    return (products.join(subjects, "nm_id", "left").groupBy("subject_name", "month")
            .agg(F.sum("days").alias("product_days"), F.sum("negotiated").cast("bigint").alias("negotiated_profit"),
                 F.sum("standard").cast("decimal(18,2)").alias("standard_profit"))
            .withColumn("gain", (F.col("negotiated_profit") - F.col("standard_profit")).cast("decimal(18,2)")))


def run_settled_product_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return settled_product_profit(settlements(t.settlement_lines, SETTLED), weekly_unit_cost(t.articles, t.cost_prices),
                                  ads.ad_spend_by_product(t.ad_spend, ads.registry_rows(t.campaigns)))


def run_tariff_vs_standard_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    unit = pnl.article_unit_profit(t.order_lines, t.articles, t.cost_prices, t.tariffs, t.net_profits)
    return tariff_vs_standard_terms(unit, pnl.article_daily_metrics(t.order_lines, t.net_profits), t.articles)


_SIGN = "CASE doc_type_name WHEN 'Продажа' THEN 1 WHEN 'Возврат' THEN -1 END"

SETTLED_PRODUCT_PROFIT_SQL = f"""
WITH s AS (SELECT nm_id, CAST(date_trunc('week', date_from) AS DATE) AS week, SUM(quantity * {_SIGN}) AS units,
    SUM(retail_price_withdisc_rub * {_SIGN}) AS revenue,
    COALESCE(SUM(ppvz_for_pay * {_SIGN}), 0) - SUM(COALESCE(delivery_rub, 0) + COALESCE(penalty, 0) + COALESCE(deduction, 0)) AS payout
  FROM ({LOAD_SETTLEMENTS_SQL}) WHERE nm_id IS NOT NULL AND date_from IS NOT NULL GROUP BY 1, 2),
ad AS (SELECT nm_id, CAST(date_trunc('week', date) AS DATE) AS week, SUM(adv_spend) AS ad_spend
  FROM ({ads.AD_SPEND_BY_PRODUCT_SQL}) GROUP BY 1, 2),
c AS (SELECT a.nm_id, CAST(date_trunc('week', p.date) AS DATE) AS week, CAST({exact_mean("p.purchase_price", 2)} AS DECIMAL(12,2)) AS unit_cost
  FROM (SELECT DISTINCT nm_id, local_vendor_code FROM articles) a JOIN ({pnl.ONE_COST_PER_CODE_SQL}) p USING (local_vendor_code) GROUP BY 1, 2),
j AS (SELECT nm_id, week, CAST(COALESCE(units, 0) AS BIGINT) AS units, CAST(COALESCE(revenue, 0) AS DECIMAL(18,2)) AS revenue,
    CAST(COALESCE(payout, 0) AS DECIMAL(18,2)) AS payout, unit_cost, CAST(COALESCE(ad_spend, 0) AS DECIMAL(18,2)) AS ad_spend
  FROM s FULL JOIN ad USING (nm_id, week) LEFT JOIN c USING (nm_id, week))
SELECT *, CAST(round(payout - CASE WHEN units = 0 THEN 0 ELSE units * unit_cost END - ad_spend
  - revenue * CAST(0.06 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS profit FROM j"""

TARIFF_VS_STANDARD_TERMS_SQL = f"""
WITH r AS (SELECT u.nm_id, strftime(u.date, '%Y-%m') AS month, u.profit, m.sum_net_profit
  FROM ({pnl.ARTICLE_UNIT_PROFIT_SQL}) u JOIN ({pnl.ARTICLE_DAILY_METRICS_SQL}) m ON m.nm_id = u.nm_id AND m.date = u.date
  WHERE u.profit IS NOT NULL AND m.sum_net_profit IS NOT NULL)
SELECT a.subject_name, month, COUNT(*) AS product_days, CAST(SUM(profit) AS BIGINT) AS negotiated_profit,
  CAST(SUM(sum_net_profit) AS DECIMAL(18,2)) AS standard_profit, CAST(SUM(profit) - SUM(sum_net_profit) AS DECIMAL(18,2)) AS gain
FROM r LEFT JOIN (SELECT DISTINCT nm_id, subject_name FROM articles) a ON a.nm_id = r.nm_id GROUP BY 1, 2"""
