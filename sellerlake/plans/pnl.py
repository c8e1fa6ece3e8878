"""Orders, sales, purchase costs and daily profit and loss per account.

Three P&L models are kept, each in its own table:

* flat rate  - order revenue from the funnel, realized sales, purchase cost and ad
  spend, with tax and commission at one flat percentage;
* tariff     - per-product order profit under the negotiated category
  tariffs plus bought-out sales profit, bonuses and ad spend;
* rollup     - per-product daily results rolled up to account and day.

All groupings and joins carry the date, so one plan covers a whole window of
days.  Money stays decimal until the final rounding, which is half away from
zero; means are exact (sum over count) before rounding.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from operator import sub

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import account_key, as_date, parse_decimal, year_month
from sellerlake.operators.dedup import latest_per_key, top_n_per_group
from sellerlake.operators.relational import fill_zero, number_rows, stamp, union_batches
from sellerlake.operators.tables import (PartitionedTable, SnapshotTable, check_unique_keys,
                                         publish_append)
from sellerlake.plans import ads
from sellerlake.plans.funnel import cost_of_orders, ending_between, funnel_daily_all, order_revenue
from sellerlake.plans.sqltext import exact_mean
from sellerlake.schemas import PNL_FLAT_SCHEMA, PNL_TARIFF_SCHEMA, PRODUCT_DAYS_SCHEMA, TARIFF_SCHEMA
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables

# Flat tax and marketplace commission, percent.
TAX = 6
COMMISSION = 26
# Negotiated tariffs change on this day.
CUTOVER = dt.date(2025, 10, 1)
# Open-ended tariffs run to this date.
OPEN_END = dt.date(2100, 12, 31)


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-null values, exact to 12 decimals (NULL when none).

    Operands are cast to narrow decimals first so Spark's precision rules keep
    the quotient's scale instead of cutting it to 6 digits.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("decimal(28,4)"), F.count(col).cast("decimal(12,0)")) \
        .cast("decimal(24,12)")


def times_mean(count: Column, c: Column | str) -> Column:
    """``count * mean(c)`` computed as ``count * sum(c) / n(c)``: dividing last keeps the
    product exact, so a value that lands on a rounding boundary is not nudged off it."""
    col = F.col(c) if isinstance(c, str) else c
    num = (count.cast("decimal(12,0)") * F.sum(col)).cast("decimal(30,4)")
    return F.try_divide(num, F.count(col).cast("decimal(12,0)"))


def as_bigint(c: Column) -> Column:
    """Round half away from zero to an integer."""
    return F.round(c, 0).cast("bigint")


# ---------------------------------------------------------------------------
# Building blocks


def unique_sales(sale_records: DataFrame) -> DataFrame:
    """Sales and returns with exact repeats removed."""
    return sale_records.dropDuplicates()


def latest_orders(order_lines: DataFrame, columns=("nm_id", "date", "price_with_disc")) -> DataFrame:
    """Each order line's latest version (greatest ``last_change_date``), cancelled ones included.
    Only ``columns`` are read and shuffled."""
    return latest_per_key(order_lines.select("srid", "last_change_date", *columns), ["srid"], ["last_change_date"])


def article_map(articles: DataFrame) -> DataFrame:
    return articles.select("nm_id", "account", "local_vendor_code")


def attach_article(facts: DataFrame, articles: DataFrame) -> DataFrame:
    """Every matching product row's account and seller code; unmatched facts keep NULLs.

    The product table is a dimension; AQE broadcasts it when its measured size
    is under the broadcast threshold and otherwise splits skewed product keys.
    """
    return facts.join(article_map(articles), "nm_id", "left")


def sales_with_article(sale_records: DataFrame, articles: DataFrame) -> DataFrame:
    sales = unique_sales(sale_records).select("sale_id", "nm_id", "date", "price_with_disc",
                                              "is_realization")
    return attach_article(sales, articles).select(
        "sale_id", "nm_id", "date", "price_with_disc", "is_realization", "account", "local_vendor_code")


def one_cost_per_code(cost_prices: DataFrame) -> DataFrame:
    """One purchase price per seller code and day: the highest non-null price."""
    return (cost_prices.groupBy("local_vendor_code", "date")
            .agg(F.max("purchase_price").cast("decimal(12,2)").alias("purchase_price")))


def attach_cost(sale_records: DataFrame, articles: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """Realized sales with their product's seller code and that day's purchase price (no carry-forward)."""
    sales = sales_with_article(sale_records, articles).where(F.col("is_realization").eqNullSafe(True))
    return (sales.join(one_cost_per_code(cost_prices), ["local_vendor_code", "date"], "left")
            .select("sale_id", "date", "account", "local_vendor_code", "price_with_disc",
                    "purchase_price"))


def realized_sales(sale_records: DataFrame, articles: DataFrame) -> DataFrame:
    """Realized sales amount and count per upper-cased account and day."""
    sales = sales_with_article(sale_records, articles).where(F.col("is_realization").eqNullSafe(True))
    return (sales.groupBy(account_key("account").alias("account"), "date")
            .agg(F.sum("price_with_disc").cast("decimal(18,2)").alias("sales_sum"),
                 F.count(F.lit(1)).alias("sales_count")))


def cost_of_sales(sale_records: DataFrame, articles: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """Purchase cost of realized sales per account and day: priced sales times the mean cost,
    so a sale with no cost is charged the day's mean."""
    rows = attach_cost(sale_records, articles, cost_prices)
    value = times_mean(F.count("price_with_disc"), "purchase_price")
    return (rows.groupBy(account_key("account").alias("account"), "date")
            .agg(F.round(value, 2).cast("decimal(18,2)").alias("cost_price_sales")))


def cost_coverage_gaps(sale_records: DataFrame, articles: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """Realized sales per account and day, and how many lack a same-day purchase price."""
    rows = attach_cost(sale_records, articles, cost_prices)
    return (rows.groupBy(account_key("account").alias("account"), "date")
            .agg(F.count(F.lit(1)).alias("realized"),
                 F.count(F.when(F.col("purchase_price").isNull(), 1)).alias("without_cost")))


def standard_terms_profit(net_profits: DataFrame, articles: DataFrame) -> DataFrame:
    """Net profit under standard terms per upper-cased account and day."""
    rows = attach_article(net_profits.dropDuplicates(), articles)
    return (rows.groupBy(account_key("account").alias("account"), "date")
            .agg(F.sum("sum_net_profit").cast("decimal(18,2)").alias("general_profit_orders")))


def link_sales_orders(sale_records: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each sale with its order's earliest date and a 1 / 0 / NULL buyout flag."""
    first = order_lines.groupBy("srid").agg(F.min("date").alias("order_date"))
    sales = unique_sales(sale_records)
    return (sales.join(first, "srid", "left")
            .select("sale_id", "srid", "nm_id", "date", "price_with_disc", "order_date",
                    F.col("is_realization").cast("int").alias("buyout")))


def article_daily_metrics(order_lines: DataFrame, net_profits: DataFrame) -> DataFrame:
    """Per product and day: order revenue and count (latest order versions) and net profit."""
    orders = (latest_orders(order_lines).groupBy("nm_id", "date")
              .agg(F.sum("price_with_disc").cast("decimal(18,2)").alias("orders_sum_rub"),
                   F.count(F.lit(1)).alias("orders_count")))
    profit = (net_profits.dropDuplicates().groupBy("nm_id", "date")
              .agg(F.sum("sum_net_profit").cast("decimal(18,2)").alias("sum_net_profit")))
    both = orders.join(profit, ["nm_id", "date"], "full")
    return both.select("nm_id", "date", "orders_sum_rub",
                       F.coalesce(F.col("orders_count"), F.lit(0)).cast("bigint").alias("orders_count"),
                       "sum_net_profit")


def tariff_rates(tariffs: DataFrame) -> DataFrame:
    """Tariff rows with the FBS rate read as a decimal (point or comma)."""
    return tariffs.select("subject_name", "date_from",
                          parse_decimal("fbs_individual_conditions", 9, 4).alias("rate"))


def product_tariff_rates(articles: DataFrame, tariffs: DataFrame, cutover=CUTOVER) -> DataFrame:
    """Per (product, category): the mean negotiated FBS rate before and after the cutover."""
    cutover = as_date(cutover)
    per_subject = tariff_rates(tariffs).groupBy("subject_name").agg(
        F.round(exact_avg(F.when(F.col("date_from") < F.lit(cutover), F.col("rate"))), 4)
        .cast("decimal(9,4)").alias("rate_old"),
        F.round(exact_avg(F.when(F.col("date_from") >= F.lit(cutover), F.col("rate"))), 4)
        .cast("decimal(9,4)").alias("rate_new"))
    products = articles.where(F.col("subject_name").isNotNull()).select("nm_id", "subject_name").distinct()
    return products.join(per_subject, "subject_name", "left").select("nm_id", "subject_name",
                                                                     "rate_old", "rate_new")


def with_unit_profit(per: DataFrame, articles: DataFrame, tariffs: DataFrame, tax=TAX, cutover=CUTOVER) -> DataFrame:
    """Add ``unit_profit``, what one piece earns under the negotiated tariff: the mean price ``P``, less tax and
    commission, less the mean ``cost``.  ``per`` has one row per product, account and day."""
    cutover = as_date(cutover)
    rates = (product_tariff_rates(articles, tariffs, cutover).groupBy("nm_id")
             .agg(exact_avg("rate_old").alias("rate_old"), exact_avg("rate_new").alias("rate_new")))
    rate = F.when(F.col("date") < F.lit(cutover), F.col("rate_old")).otherwise(F.col("rate_new"))
    p = F.col("P").cast("decimal(12,0)")
    fees = (p * (F.lit(Decimal(tax)).cast("decimal(4,0)") + rate).cast("decimal(24,12)")
            ).cast("decimal(36,12)") / F.lit(100).cast("decimal(3,0)")
    unit = F.round(p - fees.cast("decimal(36,12)") - F.col("cost"), 0).cast("bigint")
    return per.join(rates, "nm_id", "left").withColumn("unit_profit", unit).drop("rate_old", "rate_new")


def article_unit_profit(order_lines: DataFrame, articles: DataFrame, cost_prices: DataFrame,
                        tariffs: DataFrame, net_profits: DataFrame, tax=TAX, cutover=CUTOVER) -> DataFrame:
    """Per product, account and day: unit profit on orders under the negotiated tariff, profit,
    revenue, order count and purchase cost."""
    orders = attach_article(latest_orders(order_lines).select("srid", "nm_id", "date", "price_with_disc"),
                            articles)
    orders = orders.join(one_cost_per_code(cost_prices), ["local_vendor_code", "date"], "left")
    per = (orders.groupBy("nm_id", account_key("account").alias("account"), "date")
           .agg(F.round(exact_avg("price_with_disc"), 0).alias("P"),
                exact_avg("purchase_price").alias("cost"),
                F.sum("purchase_price").alias("cost_sum"), F.count("purchase_price").alias("cost_n")))
    metrics = article_daily_metrics(order_lines, net_profits).select(
        "nm_id", "date", F.col("orders_count").alias("n"), F.col("orders_sum_rub").alias("revenue"))
    j = with_unit_profit(per, articles, tariffs, tax, cutover).join(metrics, ["nm_id", "date"], "left")
    n = F.col("n").cast("decimal(12,0)")
    cost_total = F.try_divide((n * F.col("cost_sum")).cast("decimal(30,4)"), F.col("cost_n").cast("decimal(12,0)"))
    return j.select("nm_id", "account", "date", "unit_profit",
                    (F.col("unit_profit") * F.col("n")).alias("profit"), F.col("revenue"),
                    F.col("n").alias("orders_count"),
                    F.round(cost_total, 2).cast("decimal(18,2)").alias("purchase_orders_price"))


def buyout_profit(sale_records: DataFrame, order_lines: DataFrame, articles: DataFrame,
                  cost_prices: DataFrame, net_profits: DataFrame, tax=TAX,
                  commission=COMMISSION) -> DataFrame:
    """Per account and day: bought-out sales profit at flat tax and commission, cost, and
    standard-terms profit."""
    rows = attach_article(link_sales_orders(sale_records, order_lines), articles)
    rows = rows.join(one_cost_per_code(cost_prices).withColumnRenamed("purchase_price", "cost"),
                     ["local_vendor_code", "date"], "left")
    np_ = (net_profits.dropDuplicates().groupBy("nm_id", "date")
           .agg(F.sum("net_profit").alias("np")))
    rows = rows.join(np_, ["nm_id", "date"], "left")
    per = rows.groupBy(account_key("account").alias("account"), "date").agg(
        F.sum("buyout").cast("bigint").alias("B"),
        F.round(exact_avg("price_with_disc"), 0).cast("decimal(12,0)").alias("P"),
        exact_avg("cost").alias("C"),
        F.round(times_mean(F.sum("buyout"), "cost"), 2).cast("decimal(18,2)").alias("purchase_sales_price"),
        F.round(times_mean(F.sum("buyout"), "np"), 0).cast("bigint").alias("non_cond_profit"),
        F.sum("price_with_disc").cast("decimal(18,2)").alias("sum_sales"))
    b = F.col("B").cast("decimal(12,0)")
    fees = (F.col("P") * F.lit(Decimal(tax + commission)).cast("decimal(4,0)")) / F.lit(100).cast("decimal(3,0)")
    unit = F.round(F.col("P") - fees.cast("decimal(24,12)") - F.col("C"), 0)
    return per.select("account", "date", "sum_sales", F.col("B").alias("buyout_count"),
                      (unit * b).cast("bigint").alias("sales_profit"), "purchase_sales_price",
                      "non_cond_profit")


def ad_cost_share(spend_by_product: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per advertised product and day: ad spend, order revenue, and the share of revenue spent
    on ads (NULL when the product had no order revenue that day)."""
    revenue = metrics.select("nm_id", "date", "orders_sum_rub")
    j = spend_by_product.join(revenue, ["nm_id", "date"], "left")
    rev = F.coalesce(F.col("orders_sum_rub"), F.lit(0)).cast("decimal(18,2)")
    return j.select("nm_id", "date", "adv_spend", rev.alias("revenue"),
                    F.when(rev != 0, F.col("adv_spend").cast("double") / rev.cast("double")).alias("share"))


def top_products_by_profit(unit_profit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest summed profit per account and month."""
    totals = (unit_profit.where(F.col("profit").isNotNull())
              .groupBy("account", year_month("date").alias("month"), "nm_id")
              .agg(F.sum("profit").cast("bigint").alias("total")))
    top = top_n_per_group(totals, ["account", "month"], [F.col("total").desc(), F.col("nm_id")], n)
    return top.select("account", "month", "nm_id", "total", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# P&L models


def window_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def pnl_flat_rate(t: Tables, as_of, days: int = 28, tax=TAX, commission=COMMISSION,
                  funnel_daily: DataFrame | None = None) -> DataFrame:
    """Daily P&L per account at flat tax and commission for the ``days`` days before ``as_of``.

    Orders come from the stored ``funnel_daily`` if given, else from the landed items of those days."""
    start, end = window_days(as_of, days)
    in_window = F.col("date").between(F.lit(start), F.lit(end))
    if funnel_daily is None:
        funnel_daily = funnel_daily_all(ending_between(t.funnel_items, start, end),
                                        ["account", "date", "wild", "orders_sum", "order_count"])
    funnel = funnel_daily.where(in_window)
    one_cost = one_cost_per_code(t.cost_prices)
    base = order_revenue(funnel)
    parts = [
        realized_sales(t.sale_records, t.articles),
        cost_of_sales(t.sale_records, t.articles, t.cost_prices),
        standard_terms_profit(t.net_profits, t.articles),
        ads.ad_spend_split(ads.attribute_spend_daily(t.ad_spend, t.campaign_stats)),
        cost_of_orders(funnel, one_cost),
    ]
    j = base
    for part in parts:
        j = j.join(part.where(in_window), ["account", "date"], "left")
    keep = F.lit(Decimal(100 - tax - commission)) / 100
    p_orders = F.col("orders_sum") * keep - F.col("cost_price_orders")
    p_sales = F.round(F.col("sales_sum") * keep, 2) - F.col("cost_price_sales")
    out = j.select(
        "account",
        as_bigint(F.col("orders_sum")).alias("orders_sum"),
        as_bigint(F.col("sales_sum")).alias("sales_sum"),
        as_bigint(p_orders).alias("profit_by_ind_cond_orders"),
        as_bigint(p_sales).alias("profit_by_ind_cond_sales"),
        as_bigint(F.col("sales_count")).alias("sales_count"),
        as_bigint(F.col("order_count")).alias("order_count"),
        as_bigint(F.col("adv_spend")).alias("adv_spend"),
        as_bigint(F.col("bonuses")).alias("bonuses"),
        as_bigint(p_sales - F.col("adv_spend")).alias("profit_cond_sales_minus_adv_spend"),
        as_bigint(F.col("cost_price_orders")).alias("cost_price_orders"),
        as_bigint(F.col("cost_price_sales")).alias("cost_price_sales"),
        as_bigint(F.col("general_profit_orders")).alias("general_profit_orders"),
        "date")
    return fill_zero(out)


def pnl_tariff(t: Tables, as_of, days: int = 28, tax=TAX, commission=COMMISSION,
               cutover=CUTOVER) -> DataFrame:
    """Daily P&L per account under negotiated tariffs, with bonuses and ad spend."""
    start, end = window_days(as_of, days)
    in_window = F.col("date").between(F.lit(start), F.lit(end))
    unit = article_unit_profit(t.order_lines, t.articles, t.cost_prices, t.tariffs, t.net_profits,
                               tax, cutover).where(in_window)
    base = unit.groupBy("account", "date").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit_by_cond_general_orders"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("purchase_orders_price").alias("purchase_orders_price"))
    sales = buyout_profit(t.sale_records, t.order_lines, t.articles, t.cost_prices, t.net_profits,
                          tax, commission).where(in_window)
    spend = ads.ad_spend_split(ads.attribute_spend_by_campaign(t.ad_spend, t.campaign_stats)).where(in_window)
    j = base.join(sales, ["account", "date"], "left").join(spend, ["account", "date"], "left")
    net = (F.col("sales_profit") + F.col("bonuses") - F.col("adv_spend")).cast("decimal(20,2)")
    pct = F.round(F.try_divide((net * 100).cast("decimal(24,2)"), F.col("revenue").cast("decimal(20,2)")), 2) \
        .cast("decimal(10,2)")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    net_filled = z("sales_profit") + z("bonuses") - z("adv_spend")
    return j.select(
        "account",
        as_bigint(z("revenue")).alias("revenue"),
        as_bigint(z("sum_sales")).alias("sum_sales"),
        as_bigint(z("profit_by_cond_general_orders")).alias("profit_by_cond_general_orders"),
        as_bigint(z("sales_profit")).alias("profit_by_cond_general_sales"),
        as_bigint(z("buyout_count")).alias("buyot_count"),
        as_bigint(z("orders_count")).alias("orders_count"),
        as_bigint(z("adv_spend")).alias("adv_spend"),
        as_bigint(z("bonuses")).alias("bonuses"),
        as_bigint(net_filled).alias("profit_cond_minus_adv_spend"),
        as_bigint(z("purchase_orders_price")).alias("purchase_orders_price"),
        as_bigint(z("purchase_sales_price")).alias("purchase_sales_price"),
        as_bigint(z("non_cond_profit")).alias("non_cond_profit"),
        F.coalesce(pct, F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias("profit_percent"),
        "date")


def product_days(t: Tables, tax=TAX, cutover=CUTOVER) -> DataFrame:
    """Daily results of every product: the parts that the rollup model sums up.

    Per (product, upper-cased account, day): orders with their profit under the negotiated tariff,
    realized sales with theirs, purchase costs, standard-terms profit, and ad spend.  Every part counts even
    where the others are missing.  Test accounts (``'0'``) and products without an account are left out.
    """
    keys = ["nm_id", "account", "date"]
    orders = article_unit_profit(t.order_lines, t.articles, t.cost_prices, t.tariffs, t.net_profits, tax, cutover).select(
        *keys, F.col("revenue").alias("orders_sum"), "orders_count", F.col("profit").alias("profit_orders"),
        F.col("purchase_orders_price").alias("cost_orders"))
    sold = sales_with_article(t.sale_records, t.articles).where(F.col("is_realization").eqNullSafe(True))
    sold = (sold.join(one_cost_per_code(t.cost_prices), ["local_vendor_code", "date"], "left")
            .groupBy("nm_id", account_key("account").alias("account"), "date")
            .agg(F.round(exact_avg("price_with_disc"), 0).alias("P"), exact_avg("purchase_price").alias("cost"),
                 F.sum("price_with_disc").alias("sales_sum"), F.count(F.lit(1)).alias("sales_count"),
                 F.sum("purchase_price").alias("cost_sales")))
    sales = with_unit_profit(sold, t.articles, t.tariffs, tax, cutover).select(
        *keys, "sales_sum", "sales_count", "cost_sales", (F.col("unit_profit") * F.col("sales_count")).alias("profit_sales"))
    standard = (attach_article(t.net_profits.dropDuplicates(), t.articles)
                .groupBy("nm_id", account_key("account").alias("account"), "date")
                .agg(F.sum("sum_net_profit").alias("standard_profit")))
    # The registry names each campaign's account, so a product listed under two accounts is charged only where
    # its campaign runs.
    registry = (ads.registry_rows(t.campaigns).where(F.col("nm_id").isNotNull())
                .select("advert_id", "nm_id", account_key("account").alias("account")))
    spend = t.ad_spend.join(registry, "advert_id").groupBy(*keys).agg(*ads.spend_sums())
    parts = [part.where(F.col("account") != "0") for part in (orders, sales, standard, spend)]
    # Stacked rather than joined: a part without partners needs no special case, and one shuffle sums them all.
    measures = [c for c in PRODUCT_DAYS_SCHEMA.fieldNames() if c not in keys]
    return union_batches(*parts).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(PRODUCT_DAYS_SCHEMA[c].dataType).alias(c) for c in measures])


def pnl_rollup(days_of_products: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Roll ``days`` days of :func:`product_days` up to account and day (twelve measures)."""
    start, end = window_days(as_of, days)
    rows = days_of_products.where(F.col("date").between(F.lit(start), F.lit(end)))

    def total(name: str, *less: str) -> Column:
        return as_bigint(reduce(sub, [F.sum(c) for c in less], F.sum(name)))

    return fill_zero(rows.groupBy("account", "date").agg(
        total("orders_sum").alias("orders_sum"),
        total("sales_sum").alias("sales_sum"),
        total("profit_orders").alias("profit_by_ind_cond_orders"),
        total("profit_sales").alias("profit_by_ind_cond_sales"),
        total("sales_count").alias("sales_count"),
        total("orders_count").alias("order_count"),
        total("adv_spend").alias("adv_spend"),
        total("bonuses").alias("bonuses"),
        total("profit_sales", "adv_spend").alias("profit_cond_sales_minus_adv_spend"),
        total("cost_orders").alias("cost_price_orders"),
        total("cost_sales").alias("cost_price_sales"),
        total("standard_profit").alias("general_profit_orders")).select(PNL_FLAT_SCHEMA.fieldNames()))


def load_product_days(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Upsert the daily results of every product into ``orders_articles_analyze`` and return the stored table."""
    table = PartitionedTable(spark, target, PRODUCT_DAYS_SCHEMA, ["nm_id", "account", "date"], "date")
    table.upsert(product_days(t).select(PRODUCT_DAYS_SCHEMA.fieldNames()))
    return table.read()


def pnl_table(spark: SparkSession, path: str, schema=PNL_FLAT_SCHEMA) -> PartitionedTable:
    return PartitionedTable(spark, path, schema, ["account", "date"], "date")


def store_pnl(spark: SparkSession, rows: DataFrame, target: str, schema, as_of, days: int) -> DataFrame:
    """Upsert one model's window of rows (restating those days) and return the stored window."""
    table = pnl_table(spark, target, schema)
    table.upsert(rows.select(schema.fieldNames()))
    start, end = window_days(as_of, days)
    return table.read().where(F.col("date").between(F.lit(start), F.lit(end)))


def report_pnl(stored: DataFrame, since, publish_to: str, spark: SparkSession,
               history_to: str | None = None, history: DataFrame | None = None, as_of=None, history_days: int = 52,
               updated_at: dt.datetime | None = None) -> DataFrame:
    """Publish the stored P&L since ``since``, numbered by date then account, stamped.

    With ``history_to``, the last ``history_days`` days of ``history`` (the whole stored table)
    are also appended as text to a history report, without deduplication.
    """
    rows = fill_zero(stored.where(F.col("date") >= F.lit(as_date(since))))
    numbered = number_rows(rows, [F.col("date").asc_nulls_last(), F.col("account").asc_nulls_last()])
    report = stamp(numbered, updated_at)
    table = SnapshotTable(spark, publish_to)
    table.replace(report)
    if history_to is not None and as_of is not None:
        whole = stored if history is None else history
        recent = whole.where(F.col("date") >= F.lit(as_date(as_of) - dt.timedelta(days=history_days)))
        publish_append(stamp(recent.select([F.col(c).cast("string") for c in recent.columns]),
                             updated_at), history_to)
    return table.read()


def load_tariffs(spark: SparkSession, tariffs: DataFrame, target: str) -> DataFrame:
    """Upsert negotiated tariffs into ``individual_conditions``, open-ended; a repeated
    (category, start) key fails the load before anything is written."""
    rows = tariffs.select(
        "subject_name", F.col("fbo_individual_conditions").cast("bigint").alias("fbo_individual_conditions"),
        parse_decimal("fbs_individual_conditions", 5, 2).alias("fbs_individual_conditions"),
        "date_from", F.lit(OPEN_END).alias("date_to"))
    check_unique_keys(rows, ["subject_name", "date_from"])
    table = SnapshotTable(spark, target, TARIFF_SCHEMA, ["subject_name", "date_from"])
    table.upsert(rows)
    return table.read()


# ---------------------------------------------------------------------------
# Entry points over a data folder

AS_OF = dt.date(2025, 12, 29)
REPORT_SINCE = dt.date(2025, 12, 1)


def run_attach_article(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_with_article(t.sale_records, t.articles)


def run_one_cost_per_code(spark: SparkSession, folder: str) -> DataFrame:
    return one_cost_per_code(Tables(spark, folder).cost_prices)


def run_attach_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attach_cost(t.sale_records, t.articles, t.cost_prices)


def run_realized_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return realized_sales(t.sale_records, t.articles)


def run_cost_of_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cost_of_sales(t.sale_records, t.articles, t.cost_prices)


def run_cost_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cost_coverage_gaps(t.sale_records, t.articles, t.cost_prices)


def run_standard_terms_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return standard_terms_profit(t.net_profits, t.articles)


def run_link_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return link_sales_orders(t.sale_records, t.order_lines)


def run_article_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return article_daily_metrics(t.order_lines, t.net_profits)


def run_product_tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return product_tariff_rates(t.articles, t.tariffs)


def run_article_unit_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return article_unit_profit(t.order_lines, t.articles, t.cost_prices, t.tariffs, t.net_profits)


def run_buyout_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return buyout_profit(t.sale_records, t.order_lines, t.articles, t.cost_prices, t.net_profits)


def run_ad_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    spend = ads.ad_spend_by_product(t.ad_spend, ads.registry_rows(t.campaigns))
    return ad_cost_share(spend, article_daily_metrics(t.order_lines, t.net_profits))


def run_top_products_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_profit(run_article_unit_profit(spark, folder))


def run_load_pnl_flat_rate(spark: SparkSession, folder: str) -> DataFrame:
    rows = pnl_flat_rate(Tables(spark, folder), AS_OF, 28)
    return store_pnl(spark, rows, fresh_folder(spark, "conditions_calculation_flat"),
                     PNL_FLAT_SCHEMA, AS_OF, 28)


def run_load_product_days(spark: SparkSession, folder: str) -> DataFrame:
    return load_product_days(spark, Tables(spark, folder), fresh_folder(spark, "orders_articles_analyze"))


def run_load_pnl_tariff(spark: SparkSession, folder: str) -> DataFrame:
    rows = pnl_tariff(Tables(spark, folder), AS_OF, 28)
    return store_pnl(spark, rows, fresh_folder(spark, "conditions_calculation_tariff"),
                     PNL_TARIFF_SCHEMA, AS_OF, 28)


def run_load_pnl_rollup(spark: SparkSession, folder: str) -> DataFrame:
    rows = pnl_rollup(product_days(Tables(spark, folder)), AS_OF, 30)
    return store_pnl(spark, rows, fresh_folder(spark, "conditions_calculation"),
                     PNL_FLAT_SCHEMA, AS_OF, 30)


def run_report_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Load the last two 28-day windows, as earlier runs would have, and publish the newer one;
    the history takes 52 days from the table."""
    tables, target = Tables(spark, folder), fresh_folder(spark, "conditions_calculation_flat")
    for as_of in (AS_OF - dt.timedelta(days=28), AS_OF):
        stored = store_pnl(spark, pnl_flat_rate(tables, as_of, 28), target, PNL_FLAT_SCHEMA, as_of, 28)
    publish_to = fresh_folder(spark, "report_pnl")
    return report_pnl(stored, REPORT_SINCE, publish_to, spark, history_to=publish_to + "_history",
                      history=pnl_table(spark, target).read(), as_of=AS_OF)


def run_load_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    return load_tariffs(spark, Tables(spark, folder).tariffs, fresh_folder(spark, "individual_conditions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_SALES = "(SELECT DISTINCT * FROM sale_records)"
_ORDERS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY srid
    ORDER BY last_change_date DESC) AS rk FROM order_lines) WHERE rk = 1)"""
_ONE_COST = """(SELECT local_vendor_code, date, CAST(MAX(purchase_price) AS DECIMAL(12,2)) AS purchase_price
    FROM cost_prices GROUP BY local_vendor_code, date)"""

ATTACH_ARTICLE_SQL = f"""
SELECT s.sale_id, s.nm_id, s.date, s.price_with_disc, s.is_realization, a.account, a.local_vendor_code
FROM {_SALES} s LEFT JOIN articles a ON a.nm_id = s.nm_id"""

ONE_COST_PER_CODE_SQL = f"SELECT * FROM {_ONE_COST}"

ATTACH_COST_SQL = f"""
SELECT x.sale_id, x.date, x.account, x.local_vendor_code, x.price_with_disc, c.purchase_price
FROM ({ATTACH_ARTICLE_SQL}) x LEFT JOIN {_ONE_COST} c
  ON c.local_vendor_code = x.local_vendor_code AND c.date = x.date
WHERE x.is_realization IS TRUE"""

REALIZED_SALES_SQL = f"""
SELECT upper(account) AS account, date, CAST(SUM(price_with_disc) AS DECIMAL(18,2)) AS sales_sum,
       COUNT(*) AS sales_count
FROM ({ATTACH_ARTICLE_SQL}) WHERE is_realization IS TRUE GROUP BY 1, 2"""

COST_OF_SALES_SQL = f"""
SELECT upper(account) AS account, date,
  CAST(CASE WHEN COUNT(purchase_price) = 0 THEN NULL ELSE
    CAST(sign(COUNT(price_with_disc) * CAST(SUM(purchase_price * 100) AS HUGEINT))
      * ((2 * abs(COUNT(price_with_disc) * CAST(SUM(purchase_price * 100) AS HUGEINT)) + COUNT(purchase_price))
         // (2 * COUNT(purchase_price))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS cost_price_sales
FROM ({ATTACH_COST_SQL}) GROUP BY 1, 2"""

COST_COVERAGE_GAPS_SQL = f"""
SELECT upper(account) AS account, date, COUNT(*) AS realized,
       COUNT(*) FILTER (WHERE purchase_price IS NULL) AS without_cost
FROM ({ATTACH_COST_SQL}) GROUP BY 1, 2"""

STANDARD_TERMS_PROFIT_SQL = """
SELECT upper(a.account) AS account, n.date, CAST(SUM(n.sum_net_profit) AS DECIMAL(18,2)) AS general_profit_orders
FROM (SELECT DISTINCT * FROM net_profits) n LEFT JOIN articles a ON a.nm_id = n.nm_id GROUP BY 1, 2"""

LINK_SALES_ORDERS_SQL = f"""
SELECT s.sale_id, s.srid, s.nm_id, s.date, s.price_with_disc, o.order_date,
       CAST(s.is_realization AS INTEGER) AS buyout
FROM {_SALES} s LEFT JOIN (SELECT srid, MIN(date) AS order_date FROM order_lines GROUP BY srid) o
  ON o.srid = s.srid"""

ARTICLE_DAILY_METRICS_SQL = f"""
WITH o AS (SELECT nm_id, date, CAST(SUM(price_with_disc) AS DECIMAL(18,2)) AS orders_sum_rub,
    COUNT(*) AS orders_count FROM {_ORDERS} GROUP BY 1, 2),
p AS (SELECT nm_id, date, CAST(SUM(sum_net_profit) AS DECIMAL(18,2)) AS sum_net_profit
    FROM (SELECT DISTINCT * FROM net_profits) GROUP BY 1, 2)
SELECT COALESCE(o.nm_id, p.nm_id) AS nm_id, COALESCE(o.date, p.date) AS date, o.orders_sum_rub,
       CAST(COALESCE(o.orders_count, 0) AS BIGINT) AS orders_count, p.sum_net_profit
FROM o FULL JOIN p ON o.nm_id = p.nm_id AND o.date = p.date"""

_RATE = "TRY_CAST(replace(trim(fbs_individual_conditions), ',', '.') AS DECIMAL(9,4))"

PRODUCT_TARIFF_RATES_SQL = f"""
WITH t AS (SELECT subject_name, date_from, {_RATE} AS rate FROM tariffs),
s AS (SELECT subject_name,
    CAST({exact_mean("CASE WHEN date_from < DATE '2025-10-01' THEN rate END", 4, cents=4)} AS DECIMAL(9,4)) AS rate_old,
    CAST({exact_mean("CASE WHEN date_from >= DATE '2025-10-01' THEN rate END", 4, cents=4)} AS DECIMAL(9,4)) AS rate_new
  FROM t GROUP BY subject_name),
p AS (SELECT DISTINCT nm_id, subject_name FROM articles WHERE subject_name IS NOT NULL)
SELECT p.nm_id, p.subject_name, s.rate_old, s.rate_new FROM p LEFT JOIN s ON s.subject_name = p.subject_name"""

LOAD_TARIFFS_SQL = """
SELECT subject_name, CAST(fbo_individual_conditions AS BIGINT) AS fbo_individual_conditions,
  TRY_CAST(replace(trim(fbs_individual_conditions), ',', '.') AS DECIMAL(5,2)) AS fbs_individual_conditions,
  date_from, DATE '2100-12-31' AS date_to
FROM tariffs"""


_ARTICLES_UP = "(SELECT nm_id, upper(account) AS account, local_vendor_code FROM articles)"


def _round_ratio(num: str, den: str) -> str:
    """Exact ``round(num / den)`` half away from zero for integer SQL expressions (den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


ARTICLE_UNIT_PROFIT_SQL = f"""
WITH oa AS (SELECT o.nm_id, o.date, o.price_with_disc, a.account, a.local_vendor_code
    FROM {_ORDERS} o LEFT JOIN {_ARTICLES_UP} a ON a.nm_id = o.nm_id),
oc AS (SELECT oa.*, c.purchase_price FROM oa LEFT JOIN {_ONE_COST} c
    ON c.local_vendor_code = oa.local_vendor_code AND c.date = oa.date),
per AS (SELECT nm_id, account, date, {exact_mean("price_with_disc", 0)} AS P,
    CAST(SUM(purchase_price * 100) AS HUGEINT) AS cs, COUNT(purchase_price) AS cn FROM oc GROUP BY 1, 2, 3),
rates AS (SELECT nm_id, CAST(SUM(rate_old * 10000) AS HUGEINT) AS ro, COUNT(rate_old) AS ko,
    CAST(SUM(rate_new * 10000) AS HUGEINT) AS rn, COUNT(rate_new) AS kn
    FROM ({PRODUCT_TARIFF_RATES_SQL}) GROUP BY nm_id),
m AS ({ARTICLE_DAILY_METRICS_SQL}),
j AS (SELECT per.*, CASE WHEN per.date < DATE '2025-10-01' THEN ro ELSE rn END AS r4,
    CASE WHEN per.date < DATE '2025-10-01' THEN ko ELSE kn END AS k, m.orders_count AS n, m.orders_sum_rub AS revenue
    FROM per LEFT JOIN rates ON rates.nm_id = per.nm_id
    LEFT JOIN m ON m.nm_id = per.nm_id AND m.date = per.date),
x AS (SELECT *, CASE WHEN P IS NULL OR k IS NULL OR k = 0 OR cn = 0 THEN NULL ELSE
      CAST(P AS HUGEINT) * 100 * k * 10000 * 100 * cn - CAST(P AS HUGEINT) * (6 * k * 10000 + r4) * 100 * cn
      - cs * 100 * k * 10000 END AS xnum,
    CAST(100 AS HUGEINT) * k * 10000 * 100 * cn AS xden FROM j)
SELECT nm_id, account, date, CAST({_round_ratio("xnum", "xden")} AS BIGINT) AS unit_profit,
  CAST({_round_ratio("xnum", "xden")} * n AS BIGINT) AS profit, revenue, n AS orders_count,
  CAST(CASE WHEN cn = 0 THEN NULL ELSE CAST({_round_ratio("n * cs", "cn")} AS DECIMAL(38,0)) * 0.01 END
    AS DECIMAL(18,2)) AS purchase_orders_price
FROM x"""

BUYOUT_PROFIT_SQL = f"""
WITH la AS (SELECT l.*, a.account, a.local_vendor_code FROM ({LINK_SALES_ORDERS_SQL}) l
    LEFT JOIN {_ARTICLES_UP} a ON a.nm_id = l.nm_id),
lc AS (SELECT la.*, c.purchase_price AS cost FROM la LEFT JOIN {_ONE_COST} c
    ON c.local_vendor_code = la.local_vendor_code AND c.date = la.date),
np AS (SELECT nm_id, date, SUM(net_profit) AS np FROM (SELECT DISTINCT * FROM net_profits) GROUP BY 1, 2),
r AS (SELECT lc.*, np.np FROM lc LEFT JOIN np ON np.nm_id = lc.nm_id AND np.date = lc.date),
g AS (SELECT account, date, SUM(buyout) AS B, {exact_mean("price_with_disc", 0)} AS P,
    CAST(SUM(cost * 100) AS HUGEINT) AS cs, COUNT(cost) AS cn,
    CAST(SUM(np * 100) AS HUGEINT) AS ns, COUNT(np) AS nn,
    CAST(SUM(price_with_disc) AS DECIMAL(18,2)) AS sum_sales FROM r GROUP BY 1, 2),
x AS (SELECT *, CASE WHEN P IS NULL OR cn = 0 THEN NULL ELSE
      CAST(P AS HUGEINT) * 10000 * cn - CAST(P AS HUGEINT) * 32 * 100 * cn - cs * 100 END AS xnum,
    CAST(10000 AS HUGEINT) * cn AS xden FROM g)
SELECT account, date, sum_sales, CAST(B AS BIGINT) AS buyout_count,
  CAST({_round_ratio("xnum", "xden")} * B AS BIGINT) AS sales_profit,
  CAST(CASE WHEN cn = 0 THEN NULL ELSE CAST({_round_ratio("B * cs", "cn")} AS DECIMAL(38,0)) * 0.01 END
    AS DECIMAL(18,2)) AS purchase_sales_price,
  CAST(CASE WHEN nn = 0 THEN NULL ELSE {_round_ratio("B * ns", "100 * nn")} END AS BIGINT) AS non_cond_profit
FROM x"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""
WITH t AS (SELECT account, strftime(date, '%Y-%m') AS month, nm_id, CAST(SUM(profit) AS BIGINT) AS total
    FROM ({ARTICLE_UNIT_PROFIT_SQL}) WHERE profit IS NOT NULL GROUP BY 1, 2, 3)
SELECT account, month, nm_id, total, CAST(rk AS INTEGER) AS rank FROM (SELECT *, row_number() OVER
    (PARTITION BY account, month ORDER BY total DESC, nm_id) AS rk FROM t) WHERE rk <= 10"""


def _flat_rate_sql() -> str:
    from sellerlake.plans.ads import AD_SPEND_SPLIT_SQL
    from sellerlake.plans.funnel import COST_OF_ORDERS_SQL, ORDER_REVENUE_SQL
    win = "date BETWEEN DATE '2025-12-01' AND DATE '2025-12-28'"
    r = lambda e: f"CAST(COALESCE(round({e}), 0) AS BIGINT)"
    return f"""
WITH base AS (SELECT * FROM ({ORDER_REVENUE_SQL}) WHERE {win}),
rs AS ({REALIZED_SALES_SQL}), cs AS ({COST_OF_SALES_SQL}), sp AS ({STANDARD_TERMS_PROFIT_SQL}),
ad AS ({AD_SPEND_SPLIT_SQL}), co AS ({COST_OF_ORDERS_SQL}),
j AS (SELECT b.account, b.date, b.orders_sum, b.order_count, rs.sales_sum, rs.sales_count, cs.cost_price_sales,
    sp.general_profit_orders, ad.adv_spend, ad.bonuses, co.cost_price_orders
  FROM base b LEFT JOIN rs ON rs.account = b.account AND rs.date = b.date
  LEFT JOIN cs ON cs.account = b.account AND cs.date = b.date
  LEFT JOIN sp ON sp.account = b.account AND sp.date = b.date
  LEFT JOIN ad ON ad.account = b.account AND ad.date = b.date
  LEFT JOIN co ON co.account = b.account AND co.date = b.date)
SELECT account, {r("orders_sum")} AS orders_sum, {r("sales_sum")} AS sales_sum,
  {r("orders_sum * 0.68 - cost_price_orders")} AS profit_by_ind_cond_orders,
  {r("round(sales_sum * 0.68, 2) - cost_price_sales")} AS profit_by_ind_cond_sales,
  {r("sales_count")} AS sales_count, {r("order_count")} AS order_count, {r("adv_spend")} AS adv_spend,
  {r("bonuses")} AS bonuses,
  {r("round(sales_sum * 0.68, 2) - cost_price_sales - adv_spend")} AS profit_cond_sales_minus_adv_spend,
  {r("cost_price_orders")} AS cost_price_orders, {r("cost_price_sales")} AS cost_price_sales,
  {r("general_profit_orders")} AS general_profit_orders, date
FROM j"""


def _tariff_sql() -> str:
    from sellerlake.plans.ads import AD_SPEND_SPLIT_BY_CAMPAIGN_SQL
    win = "date BETWEEN DATE '2025-12-01' AND DATE '2025-12-28'"
    r = lambda e: f"CAST(round(COALESCE({e}, 0)) AS BIGINT)"
    net = "(CAST(sales_profit AS HUGEINT) * 100 + CAST(bonuses * 100 AS HUGEINT) - CAST(adv_spend * 100 AS HUGEINT))"
    rev = "CAST(revenue * 100 AS HUGEINT)"
    return f"""
WITH base AS (SELECT account, date, SUM(revenue) AS revenue, SUM(profit) AS profit,
    SUM(orders_count) AS orders_count, SUM(purchase_orders_price) AS purchase_orders_price
  FROM ({ARTICLE_UNIT_PROFIT_SQL}) WHERE {win} GROUP BY account, date),
s AS (SELECT * FROM ({BUYOUT_PROFIT_SQL}) WHERE {win}),
ad AS (SELECT * FROM ({AD_SPEND_SPLIT_BY_CAMPAIGN_SQL}) WHERE {win}),
j AS (SELECT base.*, s.sum_sales, s.sales_profit, s.buyout_count, s.purchase_sales_price, s.non_cond_profit,
    ad.adv_spend, ad.bonuses
  FROM base LEFT JOIN s ON s.account = base.account AND s.date = base.date
  LEFT JOIN ad ON ad.account = base.account AND ad.date = base.date)
SELECT account, {r("revenue")} AS revenue, {r("sum_sales")} AS sum_sales,
  {r("profit")} AS profit_by_cond_general_orders, {r("sales_profit")} AS profit_by_cond_general_sales,
  {r("buyout_count")} AS buyot_count, {r("orders_count")} AS orders_count, {r("adv_spend")} AS adv_spend,
  {r("bonuses")} AS bonuses,
  CAST(round(COALESCE(sales_profit, 0) + COALESCE(bonuses, 0) - COALESCE(adv_spend, 0)) AS BIGINT)
    AS profit_cond_minus_adv_spend,
  {r("purchase_orders_price")} AS purchase_orders_price, {r("purchase_sales_price")} AS purchase_sales_price,
  {r("non_cond_profit")} AS non_cond_profit,
  CAST(COALESCE(CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL
    ELSE CAST({_round_ratio(f"{net} * 10000", rev)} AS DECIMAL(38,0)) * 0.01 END, 0) AS DECIMAL(10,2))
    AS profit_percent,
  date
FROM j"""


LOAD_PNL_FLAT_RATE_SQL = _flat_rate_sql()
LOAD_PNL_TARIFF_SQL = _tariff_sql()


def _ad_cost_share_sql() -> str:
    from sellerlake.plans.ads import AD_SPEND_BY_PRODUCT_SQL
    return f"""
WITH sp AS ({AD_SPEND_BY_PRODUCT_SQL}), m AS ({ARTICLE_DAILY_METRICS_SQL}),
j AS (SELECT sp.nm_id, sp.date, sp.adv_spend, CAST(COALESCE(m.orders_sum_rub, 0) AS DECIMAL(18,2)) AS revenue
  FROM sp LEFT JOIN m ON m.nm_id = sp.nm_id AND m.date = sp.date)
SELECT nm_id, date, adv_spend, revenue,
  CASE WHEN revenue <> 0 THEN adv_spend::DOUBLE / revenue::DOUBLE END AS share FROM j"""


AD_COST_SHARE_SQL = _ad_cost_share_sql()

REPORT_PNL_ROWS_SQL = f"SELECT * FROM ({LOAD_PNL_FLAT_RATE_SQL}) WHERE date >= DATE '2025-12-01'"


def _product_days_sql() -> str:
    from sellerlake.plans.ads import REGISTRY_ROWS_SQL, _SPEND_SUMS_SQL
    spend_sums = _SPEND_SUMS_SQL.replace("payment_type", "a.payment_type").replace("upd_sum", "a.upd_sum")
    num = ("CAST(P AS HUGEINT) * 100 * k * 10000 * 100 * cn - CAST(P AS HUGEINT) * (6 * k * 10000 + r4) * 100 * cn "
           "- cs * 100 * k * 10000")
    unit = _round_ratio(f"({num})", "(CAST(100 AS HUGEINT) * k * 10000 * 100 * cn)")
    money = lambda c: f"CAST(COALESCE(SUM({c}), 0) AS DECIMAL(18,2)) AS {c}"
    whole = lambda c: f"CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}"
    return f"""
WITH u AS (SELECT nm_id, account, date, revenue AS orders_sum, orders_count, profit AS profit_orders,
    purchase_orders_price AS cost_orders FROM ({ARTICLE_UNIT_PROFIT_SQL})),
sold AS (SELECT s.nm_id, upper(s.account) AS account, s.date, {exact_mean("s.price_with_disc", 0)} AS P,
    CAST(SUM(c.purchase_price * 100) AS HUGEINT) AS cs, COUNT(c.purchase_price) AS cn, SUM(s.price_with_disc) AS sales_sum,
    COUNT(*) AS sales_count, SUM(c.purchase_price) AS cost_sales
  FROM ({ATTACH_ARTICLE_SQL}) s LEFT JOIN {_ONE_COST} c ON c.local_vendor_code = s.local_vendor_code AND c.date = s.date
  WHERE s.is_realization IS TRUE GROUP BY 1, 2, 3),
rates AS (SELECT nm_id, CAST(SUM(rate_old * 10000) AS HUGEINT) AS ro, COUNT(rate_old) AS ko,
    CAST(SUM(rate_new * 10000) AS HUGEINT) AS rn, COUNT(rate_new) AS kn FROM ({PRODUCT_TARIFF_RATES_SQL}) GROUP BY nm_id),
rated AS (SELECT sold.*, CASE WHEN date < DATE '2025-10-01' THEN ro ELSE rn END AS r4,
    CASE WHEN date < DATE '2025-10-01' THEN ko ELSE kn END AS k FROM sold LEFT JOIN rates ON rates.nm_id = sold.nm_id),
s AS (SELECT nm_id, account, date, sales_sum, sales_count, cost_sales,
    CASE WHEN P IS NOT NULL AND k > 0 AND cn > 0 THEN {unit} * sales_count END AS profit_sales FROM rated),
np AS (SELECT n.nm_id, upper(a.account) AS account, n.date, SUM(n.sum_net_profit) AS standard_profit
  FROM (SELECT DISTINCT * FROM net_profits) n JOIN articles a ON a.nm_id = n.nm_id GROUP BY 1, 2, 3),
reg AS (SELECT advert_id, nm_id, upper(account) AS account FROM ({REGISTRY_ROWS_SQL}) WHERE nm_id IS NOT NULL),
sp AS (SELECT reg.nm_id, reg.account, a.date, {spend_sums}
  FROM ad_spend a JOIN reg ON reg.advert_id = a.advert_id GROUP BY 1, 2, 3)
SELECT nm_id, account, date, {money("orders_sum")}, {whole("orders_count")}, {whole("profit_orders")}, {money("cost_orders")},
  {money("sales_sum")}, {whole("sales_count")}, {whole("profit_sales")}, {money("cost_sales")}, {money("standard_profit")},
  {money("adv_spend")}, {money("bonuses")}
FROM (FROM u UNION ALL BY NAME FROM s UNION ALL BY NAME FROM np UNION ALL BY NAME FROM sp)
WHERE account <> '0' GROUP BY 1, 2, 3"""


LOAD_PRODUCT_DAYS_SQL = _product_days_sql()


def _rollup_sql() -> str:
    r = lambda e: f"CAST(round({e}) AS BIGINT)"
    return f"""
SELECT account, {r("SUM(orders_sum)")} AS orders_sum, {r("SUM(sales_sum)")} AS sales_sum,
  {r("SUM(profit_orders)")} AS profit_by_ind_cond_orders, {r("SUM(profit_sales)")} AS profit_by_ind_cond_sales,
  {r("SUM(sales_count)")} AS sales_count, {r("SUM(orders_count)")} AS order_count,
  {r("SUM(adv_spend)")} AS adv_spend, {r("SUM(bonuses)")} AS bonuses,
  {r("SUM(profit_sales) - SUM(adv_spend)")} AS profit_cond_sales_minus_adv_spend,
  {r("SUM(cost_orders)")} AS cost_price_orders, {r("SUM(cost_sales)")} AS cost_price_sales,
  {r("SUM(standard_profit)")} AS general_profit_orders, date
FROM ({LOAD_PRODUCT_DAYS_SQL}) WHERE date BETWEEN DATE '2025-11-29' AND DATE '2025-12-28' GROUP BY account, date"""


LOAD_PNL_ROLLUP_SQL = _rollup_sql()
