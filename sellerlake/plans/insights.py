"""Questions across the whole shop: profit at every level, what ads bring, and why sales lack a cost."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions import as_date
from sellerlake.operators.relational import union_batches
from sellerlake.plans import ads
from sellerlake.plans.pnl import COMMISSION, TAX, article_daily_metrics, attach_cost, cost_of_sales, realized_sales
from sellerlake.sources.tables import Tables

#: The days of the ad effect: fitted from the first to the second, tested from there to the third (exclusive).
FIRST_DAY, TEST_FROM, TEST_UNTIL = dt.date(2025, 6, 2), dt.date(2025, 12, 1), dt.date(2025, 12, 29)
SIMILARITY = 0.8


def profit_subtotals(sales: DataFrame, costs: DataFrame, spend: DataFrame, tax: int = TAX, commission: int = COMMISSION) -> DataFrame:
    """Sales, purchase cost, ad spend and profit per account and day, with all subtotals and the grand total in one pass.

    ``level`` names what a row sums up, so that sales without an account are not taken for a subtotal."""
    parts = union_batches(sales.select("account", "date", F.col("sales_sum").alias("sales")),
                          costs.select("account", "date", F.col("cost_price_sales").alias("cost")),
                          spend.select("account", "date", F.col("adv_spend").alias("ads")))
    base = parts.groupBy("account", "date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("sales", "cost", "ads")])
    keep = F.lit(Decimal(100 - tax - commission)).cast("decimal(3,0)") * F.lit(Decimal("0.01")).cast("decimal(3,2)")
    base = (base.withColumn("profit", F.round(F.col("sales") * keep, 2) - F.col("cost") - F.col("ads"))
            .withColumn("week", F.date_trunc("week", "date").cast("date")))
    account, day, week = F.col("account"), F.col("date"), F.col("week")
    sums = base.groupingSets([[account, day], [account, week], [account], [day], [week], []], account, day, week).agg(
        F.grouping("account").alias("a"), F.grouping("date").alias("d"), F.grouping("week").alias("w"),
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("sales", "cost", "ads", "profit")])
    period = F.when(F.col("d") == 0, "day").when(F.col("w") == 0, "week")
    level = F.when(F.col("a") == 0, F.concat_ws("_", F.lit("account"), period)).otherwise(F.coalesce(period, F.lit("total")))
    return sums.where("sales is not null").select(level.alias("level"), "account", F.coalesce("date", "week").alias("period_start"), "sales", "cost", "ads", "profit")


def ad_spend_effect(spend: DataFrame, orders: DataFrame, first=FIRST_DAY, test_from=TEST_FROM, until=TEST_UNTIL) -> DataFrame:
    """How many more orders a rouble of ad spend brings per product, and how well that predicts later days.

    Least squares with a level for each weekday.  All that the fit and its test need are sums of products per
    weekday, so one aggregation serves every product at once.  ``spend`` has nm_id, date and adv_spend, ``orders`` nm_id, date and orders_count."""
    first, test_from, until = map(as_date, (first, test_from, until))
    days = [first + dt.timedelta(days=i) for i in range((until - first).days)]
    number = {(fitted, weekday): sum((d < test_from) == fitted and d.weekday() == weekday for d in days)
              for fitted in (True, False) for weekday in range(7)}
    in_span = (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(until))
    products = spend.select("nm_id").distinct()
    daily = (union_batches(spend.select("nm_id", "date", F.col("adv_spend").alias("x")),
                           orders.select("nm_id", "date", F.col("orders_count").alias("y"))).where(in_span).groupBy("nm_id", "date")
             .agg(F.coalesce(F.sum("x"), F.lit(0)).alias("exact"), F.coalesce(F.sum("y"), F.lit(0)).cast("double").alias("y"))
             .withColumn("x", F.col("exact").cast("double")))
    terms = {"x": F.col("x"), "y": F.col("y"), "xx": F.col("x") ** 2, "xy": F.col("x") * F.col("y"), "yy": F.col("y") ** 2}
    fitted = F.col("date") < F.lit(test_from)
    # Days without a row have neither spend nor orders: they add to the number of days only.
    sums = daily.join(products, "nm_id", "left_semi").groupBy("nm_id", F.weekday("date").alias("weekday")).agg(
        *[F.coalesce(F.sum(F.when(part, term)), F.lit(0.0)).alias(f"{name}_{tag}") for tag, part in (("f", fitted), ("t", ~fitted)) for name, term in terms.items()],
        F.count_if(fitted).alias("rows"), F.min(F.when(fitted, F.col("exact"))).alias("low"), F.max(F.when(fitted, F.col("exact"))).alias("high"))
    weekdays = products.crossJoin(F.broadcast(spend.sparkSession.createDataFrame(
        [(w, number[True, w], number[False, w]) for w in range(7)], "weekday int, n_f int, n_t int")))  # seven rows
    sums = weekdays.join(sums, ["nm_id", "weekday"], "left").na.fill(0)
    steady = (F.col("low") == F.col("high")) & ((F.col("rows") == F.col("n_f")) | (F.col("low") == 0)) | (F.col("rows") == 0)
    whole = Window.partitionBy("nm_id")  # seven rows
    sums = (sums.withColumn("steady", F.min(steady).over(whole))
            .withColumn("effect", F.when(~F.col("steady"), F.try_divide(
                F.sum(F.col("xy_f") - F.col("x_f") * F.col("y_f") / F.col("n_f")).over(whole),
                F.sum(F.col("xx_f") - F.col("x_f") ** 2 / F.col("n_f")).over(whole))))
            .withColumn("mean", F.sum("y_f").over(whole) / F.sum("n_f").over(whole)))
    level = (F.col("y_f") - F.col("effect") * F.col("x_f")) / F.col("n_f")
    e, x, y, n = F.col("effect"), F.col("x_t"), F.col("y_t"), F.col("n_t")
    errors = F.col("yy_t") + n * level ** 2 + e ** 2 * F.col("xx_t") - 2 * level * y - 2 * e * F.col("xy_t") + 2 * level * e * x
    plain = F.col("yy_t") + n * F.col("mean") ** 2 - 2 * F.col("mean") * y

    def root_mean(total):
        return F.sqrt(F.greatest(F.sum(total), F.lit(0.0)) / F.sum("n_t"))

    return sums.groupBy("nm_id").agg(F.first("effect").alias("effect"), root_mean(errors).alias("model_error"), root_mean(plain).alias("mean_error")).select(
        "nm_id", "effect", F.when(F.col("effect").isNotNull(), F.col("model_error")).alias("model_error"), "mean_error")


def similar_codes(left: DataFrame, right: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """All pairs (code, other, similarity) of the codes in ``left`` and ``right`` that share enough pieces of three characters.

    Prefix filtering: with its pieces sorted from rare to common, a code must share one of its first few with every code
    that is similar enough.  Only codes that meet there are compared, so common pieces bring nobody together."""
    def pieces(codes: DataFrame) -> DataFrame:
        low = F.lower("code")
        runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(low) - 2, F.lit(1))), lambda i: F.substring(low, i, F.lit(3)))
        return codes.select("code", F.array_distinct(runs).alias("p"))

    left, right = pieces(left), pieces(right)
    common = left.union(right).select(F.explode("p").alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))

    def prefixes(side: DataFrame) -> DataFrame:
        ranked = (side.select("code", F.explode("p").alias("piece")).join(common, "piece").groupBy("code")
                  .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("r")))
        size = F.size("r")
        return ranked.select("code", F.col("r.piece").alias("p"), F.explode(F.slice("r.piece", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)).alias("piece"))

    a, b = prefixes(left), prefixes(right).select(F.col("code").alias("other"), F.col("p").alias("q"), "piece")
    shared = F.size(F.array_intersect("p", "q"))
    similarity = shared / (F.size("p") + F.size("q") - shared)
    near = F.size("p").between(F.size("q") * least - 1e-9, F.size("q") / least + 1e-9)
    return a.join(b, "piece").where(near).select("code", "other", similarity.alias("similarity")).where(F.col("similarity") >= least).distinct()


def match_unpriced_codes(articles: DataFrame, cost_prices: DataFrame, sale_records: DataFrame) -> DataFrame:
    """Seller codes without any purchase price, the priced codes that nearly match them, and the sales concerned."""
    priced = cost_prices.where("purchase_price is not null and local_vendor_code is not null").select(F.col("local_vendor_code").alias("code")).distinct()
    unpriced = (articles.where("local_vendor_code is not null").select(F.col("local_vendor_code").alias("code")).distinct()
                .join(priced, "code", "left_anti"))
    sales = attach_cost(sale_records, articles, cost_prices).groupBy(F.col("local_vendor_code").alias("code")).agg(F.count("*").alias("sales"))
    return similar_codes(unpriced, priced).join(sales, "code", "left").select(
        F.col("code").alias("unpriced_code"), F.col("other").alias("priced_code"), "similarity", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))


def run_profit_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profit_subtotals(realized_sales(t.sale_records, t.articles), cost_of_sales(t.sale_records, t.articles, t.cost_prices),
                            ads.ad_spend_split(ads.attribute_spend_daily(t.ad_spend, t.campaign_stats)))


def run_ad_spend_effect(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ad_spend_effect(ads.ad_spend_by_product(t.ad_spend, ads.registry_rows(t.campaigns)), article_daily_metrics(t.order_lines, t.net_profits))


def run_match_unpriced_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return match_unpriced_codes(t.articles, t.cost_prices, t.sale_records)
