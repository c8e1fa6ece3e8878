"""Sales funnel: landed funnel items to the daily and monthly funnel tables and reports.

A funnel item is one product's statistics for one period, fetched from the
marketplace at some time.  The same product-day is fetched again on later
days with revised counts, so every table here keeps the *last arrival* per
account, product and day, ordered by ``(fetched_at, page_no, item_pos)``.
``funnel_daily`` then keeps one account per product and day (the one with the
highest ``orders_sum``); ``funnel_month`` keeps every account and every
snapshot of an open month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import (account_key, as_date, duration_minutes, month_label,
                                  month_label_order, product_code, wall_clock)
from sellerlake.operators.dedup import best_per_key, latest_per_key
from sellerlake.operators.relational import fill_zero, number_rows, stamp
from sellerlake.operators.tables import PartitionedTable, SnapshotTable
from sellerlake.plans.sqltext import exact_mean
from sellerlake.schemas import FUNNEL_COLUMNS, FUNNEL_SCHEMA, FUNNEL_TEXT_LIMIT
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables

ARRIVAL = ["fetched_at", "page_no", "item_pos"]
DAILY_KEY = ["nm_id", "date"]
MONTH_KEY = ["nm_id", "date", "account"]
RESTATE_DAYS = 28


# ---------------------------------------------------------------------------
# Flattening


def _dec(c, p: int):
    return c.try_cast(f"decimal({p},2)")


def flatten_items(items: DataFrame) -> DataFrame:
    """Nested funnel items to the 29 flat columns, keeping report kind and arrival order."""
    p = F.col("product")
    s = F.col("statistic.selected")
    day = s["period"]["end"].try_cast("date")
    return items.select(
        F.col("report"), F.col("fetched_at"), F.col("page_no"), F.col("item_pos"),
        F.col("account"),
        p["nmId"].alias("nm_id"), p["vendorCode"].alias("vendor_code"), p["title"].alias("title"),
        p["subjectId"].alias("subject_id"), p["subjectName"].alias("subject_name"),
        p["brandName"].alias("brand_name"),
        _dec(p["productRating"], 5).alias("product_rating"),
        _dec(p["feedbackRating"], 5).alias("feedback_rating"),
        p["stocks"]["wb"].alias("stocks_wb"), p["stocks"]["mp"].alias("stocks_mp"),
        p["stocks"]["balanceSum"].alias("balance_sum"),
        s["openCount"].alias("open_count"), s["cartCount"].alias("cart_count"),
        s["orderCount"].alias("order_count"), s["orderSum"].alias("orders_sum"),
        s["buyoutCount"].alias("buyout_count"), s["buyoutSum"].alias("buyout_sum"),
        s["cancelCount"].alias("cancel_count"), s["cancelSum"].alias("cancel_sum"),
        _dec(s["avgPrice"], 12).alias("avg_price"),
        _dec(s["avgOrdersCountPerDay"], 10).alias("avg_orders_count_per_day"),
        _dec(s["shareOrderPercent"], 10).alias("share_order_percent"),
        s["addToWishlist"].alias("add_to_wish_list"),
        duration_minutes(s["timeToReady"]).alias("time_to_ready"),
        _dec(s["localizationPercent"], 10).alias("localization_percent"),
        day.alias("date"),
        month_label(day).alias("month"),
        product_code(p["vendorCode"]).alias("wild"),
        s["period"]["start"].try_cast("date").alias("period_start"),
    )


def flatten_funnel(items: DataFrame) -> DataFrame:
    """One flat 29-column funnel row per landed item, repeats kept, with report kind and fetch time."""
    return flatten_items(items).select("report", "fetched_at", *FUNNEL_COLUMNS)


def overlong_text(df: DataFrame, limit: int = FUNNEL_TEXT_LIMIT):
    """A reason string for rows holding text longer than ``limit`` characters, else NULL."""
    texts = [f.name for f in FUNNEL_SCHEMA.fields if f.dataType.simpleString() == "string"]
    reasons = [F.when(F.char_length(F.col(c)) > limit, F.lit(f"{c} longer than {limit} characters"))
               for c in texts]
    return F.concat_ws("; ", *reasons)


def split_overlong(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason``) for the VARCHAR(255) text limit."""
    tagged = flat.withColumn("reason", overlong_text(flat))
    good = tagged.where(F.col("reason") == "").drop("reason")
    bad = tagged.where(F.col("reason") != "")
    return good, bad


def _daily_rows(items: DataFrame) -> DataFrame:
    return items.where(F.col("report") == "daily")


def _monthly_rows(items: DataFrame) -> DataFrame:
    return items.where(F.col("report") == "monthly")


def choose_daily(flat: DataFrame, columns: Sequence[str] = FUNNEL_COLUMNS) -> DataFrame:
    """Last arrival per (account, product, day), then one account per (product, day):
    highest ``orders_sum``, then highest ``open_count`` (NULL last), then smallest account.
    Only ``columns`` and those that decide cross the network."""
    decide = ["account", *DAILY_KEY, *ARRIVAL, "orders_sum", "open_count"]
    flat = flat.select(*dict.fromkeys([*decide, *columns]))
    # Clustering by (product, day) serves both reductions, so rows cross the network once.
    latest = latest_per_key(flat.repartition("nm_id", "date"), ["account", "nm_id", "date"], ARRIVAL)
    rank = [F.col("orders_sum").isNull(), -F.col("orders_sum"),
            F.col("open_count").isNull(), -F.col("open_count"), F.col("account")]
    return best_per_key(latest, DAILY_KEY, rank).select(*columns)


def funnel_daily_all(items: DataFrame, columns: Sequence[str] = FUNNEL_COLUMNS) -> DataFrame:
    """``columns`` of ``funnel_daily`` over every daily item, with no date window and no fetch cutoff."""
    good, _ = split_overlong(flatten_items(_daily_rows(items)))
    return choose_daily(good, columns)


def _fetched_before(as_of: dt.date):
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    return F.col("fetched_at") < wall_clock(cutoff)


def daily_window(as_of: dt.date, days: int = RESTATE_DAYS) -> tuple[dt.date, dt.date]:
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def ending_between(items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Items whose period ends from ``start`` to ``end``, by its text, so that the filter reaches the scan."""
    day = F.col("statistic.selected.period.end")
    return items.where((day >= F.lit(start.isoformat())) & (day <= F.lit(end.isoformat() + "~")))


def daily_batch(items: DataFrame, as_of: dt.date, days: int = RESTATE_DAYS
                ) -> tuple[DataFrame, DataFrame]:
    """(chosen daily rows of the restated window, rejected rows) for one load at ``as_of``."""
    start, end = daily_window(as_of, days)
    rows = ending_between(_daily_rows(items).where(_fetched_before(as_of)), start, end)
    flat = flatten_items(rows).where(F.col("date").between(F.lit(start), F.lit(end)))
    good, bad = split_overlong(flat)
    return choose_daily(good), bad


def _write_rejects(bad: DataFrame, path: str | None) -> None:
    if path is not None:
        bad.select("report", "fetched_at", "page_no", "item_pos", "account", "nm_id", "date",
                   "reason").write.mode("append").parquet(path)


def funnel_daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, FUNNEL_SCHEMA, DAILY_KEY, "date")


def funnel_month_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, FUNNEL_SCHEMA, MONTH_KEY, "date")


def load_funnel_daily(spark: SparkSession, items: DataFrame, target: str, as_of,
                      rejects: str | None = None, days: int = RESTATE_DAYS) -> DataFrame:
    """Restate the ``days`` days before ``as_of`` in the ``funnel_daily`` table at ``target``.

    Only rows fetched by the end of ``as_of`` count.  Keys inside the window are
    replaced, rows outside it stay untouched and nothing is deleted.  Overlong
    rows go to ``rejects`` with their reason.  Returns the table's rows for the window.
    """
    as_of = as_date(as_of)
    batch, bad = daily_batch(items, as_of, days)
    table = funnel_daily_table(spark, target)
    table.upsert(batch, check_keys=False)
    _write_rejects(bad, rejects)
    start, end = daily_window(as_of, days)
    return table.read().where(F.col("date").between(F.lit(start), F.lit(end)))


def month_batch(items: DataFrame, as_of: dt.date, months: int = 13) -> tuple[DataFrame, DataFrame]:
    """(monthly snapshots for the ``months`` calendar months ending with ``as_of``'s month, rejects)."""
    first = dt.date(as_of.year, as_of.month, 1)
    y, m = divmod(first.year * 12 + first.month - 1 - (months - 1), 12)
    start = dt.date(y, m + 1, 1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    start_text = F.col("statistic.selected.period.start")
    rows = (_monthly_rows(items).where(_fetched_before(as_of))
            .where((start_text >= F.lit(start.isoformat())) & (start_text < F.lit(nxt.isoformat()))))
    flat = flatten_items(rows).where((F.col("period_start") >= F.lit(start))
                                     & (F.col("period_start") < F.lit(nxt)))
    good, bad = split_overlong(flat)
    return latest_per_key(good, MONTH_KEY, ARRIVAL).select(FUNNEL_COLUMNS), bad


def load_funnel_month(spark: SparkSession, items: DataFrame, target: str, as_of,
                      rejects: str | None = None) -> DataFrame:
    """Upsert the monthly snapshots into ``funnel_month`` at ``target`` on (product, period end, account)."""
    as_of = as_date(as_of)
    batch, bad = month_batch(items, as_of)
    table = funnel_month_table(spark, target)
    table.upsert(batch, check_keys=False)
    _write_rejects(bad, rejects)
    return table.read()


def upsert_funnel_batch(spark: SparkSession, items: DataFrame, target: str,
                        cutover: dt.datetime) -> DataFrame:
    """Build ``funnel_month`` from monthly rows fetched before ``cutover``, then upsert the
    rows fetched from ``cutover`` on as one batch; returns the final table."""
    flat = flatten_items(_monthly_rows(items))
    before = F.col("fetched_at") < wall_clock(cutover)

    def reduce_(df):
        return latest_per_key(df, MONTH_KEY, ARRIVAL).select(FUNNEL_COLUMNS)

    table = funnel_month_table(spark, target)
    table.replace_partitions(reduce_(flat.where(before)))
    table.upsert(reduce_(flat.where(~before)))
    return table.read()


def restated_funnel_daily(items: DataFrame, first_as_of, last_as_of,
                          days: int = RESTATE_DAYS) -> DataFrame:
    """The ``funnel_daily`` table left by daily loads for every ``as_of`` from ``first_as_of``
    to ``last_as_of``, each restating its trailing ``days`` days.

    Later loads see a superset of the rows earlier loads saw, so each day ends
    up as chosen by the last load whose window covers it, the one at
    ``min(day + days, last_as_of)``.  That gives one plan instead of one job per
    day: every row is kept when it was fetched by the end of that load's day.
    """
    first_as_of, last_as_of = as_date(first_as_of), as_date(last_as_of)
    flat = flatten_items(_daily_rows(items))
    lo, hi = first_as_of - dt.timedelta(days=days), last_as_of - dt.timedelta(days=1)
    last_load = F.least(F.date_add(F.col("date"), days), F.lit(last_as_of))
    seen = F.col("fetched_at") < F.date_add(last_load, 1).cast("timestamp_ntz")
    flat = flat.where(F.col("date").between(F.lit(lo), F.lit(hi)) & seen)
    good, _ = split_overlong(flat)
    return choose_daily(good)


def replay_daily_loads(spark: SparkSession, items: DataFrame, target: str, first_as_of,
                       last_as_of, days: int = RESTATE_DAYS) -> DataFrame:
    """Run :func:`load_funnel_daily` for every day in turn (the incremental path a scheduler
    would take); equal to :func:`restated_funnel_daily`."""
    day, last = as_date(first_as_of), as_date(last_as_of)
    while day <= last:
        load_funnel_daily(spark, items, target, day, days=days)
        day += dt.timedelta(days=1)
    return funnel_daily_table(spark, target).read()


# ---------------------------------------------------------------------------
# Reports and analytics over funnel_daily


REPORT_MEASURES = ["open_count", "cart_count", "order_count", "orders_sum", "buyout_count",
                   "buyout_sum", "cancel_count", "cancel_sum"]


def funnel_monthly_rollup(funnel_daily: DataFrame) -> DataFrame:
    """Per (month, product code, account): summed measures and the unweighted mean price."""
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in REPORT_MEASURES]
    mean_price = F.round(F.try_divide(F.sum("avg_price"), F.count("avg_price")), 2)
    aggs.append(F.coalesce(mean_price, F.lit(0)).cast("decimal(12,2)").alias("avg_price"))
    return funnel_daily.groupBy("month", "wild", "account").agg(*aggs)


def report_funnel_month(spark: SparkSession, funnel_daily: DataFrame, publish_to: str,
                        updated_at: dt.datetime | None = None) -> DataFrame:
    """Publish the monthly rollup of the daily funnel table, numbered for the report."""
    rollup = funnel_monthly_rollup(funnel_daily)
    order = [month_label_order(F.col("month")).asc_nulls_last(), F.col("orders_sum").desc(),
             F.col("account").asc_nulls_last(), F.col("wild").asc_nulls_last()]
    report = stamp(number_rows(rollup, order), updated_at)
    table = SnapshotTable(spark, publish_to)
    table.replace(report)
    return table.read()


YTD_COLUMNS = ["nm_id", "brand_name", "title", "date", "open_count", "cart_count", "order_count",
               "orders_sum", "buyout_count", "buyout_sum", "cancel_count", "cancel_sum",
               "avg_price", "avg_orders_count_per_day", "add_to_wish_list",
               "localization_percent", "time_to_ready", "stocks_mp", "stocks_wb", "wild",
               "account", "month"]


def funnel_ytd(funnel_month: DataFrame, as_of) -> DataFrame:
    """This year's monthly snapshots up to yesterday, 22 report columns, numeric NULL as 0."""
    as_of = as_date(as_of)
    rows = funnel_month.where(F.col("date").between(F.lit(dt.date(as_of.year, 1, 1)),
                                                    F.lit(as_of - dt.timedelta(days=1))))
    return fill_zero(rows.select(YTD_COLUMNS))


def report_funnel_ytd(spark: SparkSession, funnel_month: DataFrame, publish_to: str, as_of,
                      updated_at: dt.datetime | None = None) -> DataFrame:
    """Publish this year's snapshots of the monthly funnel table."""
    table = SnapshotTable(spark, publish_to)
    table.replace(stamp(funnel_ytd(funnel_month, as_of), updated_at))
    return table.read()


def order_revenue(funnel_daily: DataFrame) -> DataFrame:
    """Order revenue and count per upper-cased account and day."""
    return (funnel_daily.groupBy(account_key("account").alias("account"), "date")
            .agg(F.sum("orders_sum").cast("bigint").alias("orders_sum"),
                 F.sum("order_count").cast("bigint").alias("order_count")))


def funnel_conversion_monthly(funnel_daily: DataFrame) -> DataFrame:
    """Per product and month: opens, carts, orders, buyouts and the rates between them."""
    sums = funnel_daily.groupBy("nm_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(a)
          for c, a in [("open_count", "opens"), ("cart_count", "carts"),
                       ("order_count", "orders"), ("buyout_count", "buyouts")]])

    def rate(n, d):
        return F.when(F.col(d) != 0, F.col(n).cast("double") / F.col(d).cast("double"))

    return sums.select("nm_id", "month", "opens", "carts", "orders", "buyouts",
                       rate("carts", "opens").alias("cart_rate"),
                       rate("orders", "carts").alias("order_rate"),
                       rate("buyouts", "orders").alias("buyout_rate"))


def funnel_month_latest_snapshot(funnel_month: DataFrame) -> DataFrame:
    """Per (product, account, month) the snapshot with the latest period end, unchanged."""
    return latest_per_key(funnel_month, ["nm_id", "account", "month"], ["date"]).select(FUNNEL_COLUMNS)


def stock_cover_days(funnel_daily: DataFrame) -> DataFrame:
    """Per product, from its latest day: stock on hand and how many days it lasts at the order pace."""
    last = latest_per_key(funnel_daily.select("nm_id", "date", "stocks_wb", "stocks_mp",
                                              "avg_orders_count_per_day"), ["nm_id"], ["date"])
    stock = (F.coalesce(F.col("stocks_wb"), F.lit(0)) + F.coalesce(F.col("stocks_mp"), F.lit(0)))
    pace = F.col("avg_orders_count_per_day")
    return last.select("nm_id", "date", stock.cast("bigint").alias("stock"), pace.alias("pace"),
                       F.when(pace != 0, stock.cast("double") / pace.cast("double")).alias("cover_days"))


def cost_of_orders(funnel_daily: DataFrame, one_cost: DataFrame) -> DataFrame:
    """Purchase cost of ordered units per upper-cased account and day: ``sum(order_count * price)``
    over rows whose product code has a price that day."""
    costs = one_cost.select(F.col("local_vendor_code").alias("wild"), "date", "purchase_price")
    joined = funnel_daily.join(costs, ["wild", "date"], "left")
    return (joined.groupBy(account_key("account").alias("account"), "date")
            .agg(F.round(F.sum(F.col("order_count") * F.col("purchase_price")), 2)
                 .cast("decimal(18,2)").alias("cost_price_orders")))


def orders_forecast(funnel_daily: DataFrame, horizon_start, horizon_days: int = 7,
                    weeks: int = 4) -> DataFrame:
    """Forecast each product's orders for the ``horizon_days`` days from ``horizon_start``.

    Uses only days before ``horizon_start``: the median of the last ``weeks`` weekly
    order sums (days without a row count 0), scaled to the horizon.  The median
    ignores a single promotional spike or stock-out week that a plain "same as
    last week" forecast would carry forward.  One aggregation per product.
    """
    start = as_date(horizon_start)
    hist = funnel_daily.where(F.col("date") < F.lit(start))
    age = F.datediff(F.lit(start), F.col("date"))
    orders = F.coalesce(F.col("order_count"), F.lit(0)).cast("double")
    per = hist.groupBy("nm_id").agg(*[
        F.sum(F.when((age > 7 * i) & (age <= 7 * (i + 1)), orders).otherwise(0.0)).alias(f"w{i}")
        for i in range(weeks)])
    ordered = F.array_sort(F.array(*[F.col(f"w{i}") for i in range(weeks)]))
    mid = weeks // 2
    median = (ordered[mid] if weeks % 2 else (ordered[mid - 1] + ordered[mid]) / 2)
    return per.select("nm_id", F.greatest(median * horizon_days / 7, F.lit(0.0)).alias("forecast"))


# ---------------------------------------------------------------------------
# Entry points over a data folder


AS_OF = dt.date(2025, 12, 29)
YTD_AS_OF = dt.date(2025, 12, 29)
MONTH_CUTOVER = dt.datetime(2025, 10, 1)
REPLAY_FIRST, REPLAY_LAST = dt.date(2025, 6, 3), dt.date(2025, 12, 29)
FORECAST_START = dt.date(2025, 12, 22)


def run_flatten_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_funnel(Tables(spark, folder).funnel_items)


def run_load_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "funnel_daily")
    return load_funnel_daily(spark, Tables(spark, folder).funnel_items, target, AS_OF,
                             rejects=target + "_rejects")


def run_load_funnel_month(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "funnel_month")
    return load_funnel_month(spark, Tables(spark, folder).funnel_items, target, AS_OF,
                             rejects=target + "_rejects")


def run_upsert_funnel_batch(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_funnel_batch(spark, Tables(spark, folder).funnel_items,
                               fresh_folder(spark, "funnel_month"), MONTH_CUTOVER)


def run_replay_daily_funnel_loads(spark: SparkSession, folder: str) -> DataFrame:
    rows = restated_funnel_daily(Tables(spark, folder).funnel_items, REPLAY_FIRST, REPLAY_LAST)
    table = funnel_daily_table(spark, fresh_folder(spark, "funnel_daily"))
    table.upsert(rows, check_keys=False)
    return table.read()


def run_report_funnel_month(spark: SparkSession, folder: str) -> DataFrame:
    daily = funnel_daily_all(Tables(spark, folder).funnel_items, ["month", "wild", "account", "avg_price", *REPORT_MEASURES])
    return report_funnel_month(spark, daily, fresh_folder(spark, "report_funnel_month"))


def run_report_funnel_ytd(spark: SparkSession, folder: str) -> DataFrame:
    snapshots, _ = month_batch(Tables(spark, folder).funnel_items, YTD_AS_OF)
    return report_funnel_ytd(spark, snapshots, fresh_folder(spark, "report_funnel_ytd"), YTD_AS_OF)


def run_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return order_revenue(funnel_daily_all(Tables(spark, folder).funnel_items, ["account", "date", "orders_sum", "order_count"]))


def run_funnel_conversion_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_conversion_monthly(funnel_daily_all(
        Tables(spark, folder).funnel_items, ["nm_id", "month", "open_count", "cart_count", "order_count", "buyout_count"]))


def run_funnel_month_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    batch, _ = month_batch(Tables(spark, folder).funnel_items, AS_OF)
    return funnel_month_latest_snapshot(batch)


def run_stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    return stock_cover_days(funnel_daily_all(
        Tables(spark, folder).funnel_items, ["nm_id", "date", "stocks_wb", "stocks_mp", "avg_orders_count_per_day"]))


def run_cost_of_orders(spark: SparkSession, folder: str) -> DataFrame:
    from sellerlake.plans.pnl import one_cost_per_code
    t = Tables(spark, folder)
    daily = funnel_daily_all(t.funnel_items, ["account", "date", "wild", "order_count"])
    return cost_of_orders(daily, one_cost_per_code(t.cost_prices))


def run_orders_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return orders_forecast(funnel_daily_all(Tables(spark, folder).funnel_items), FORECAST_START)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views)


def _flat_sql(where: str = "TRUE") -> str:
    s = "statistic.selected"
    return f"""
  SELECT report, fetched_at, page_no, item_pos, account,
    product.nmId AS nm_id, product.vendorCode AS vendor_code, product.title AS title,
    product.subjectId AS subject_id, product.subjectName AS subject_name,
    product.brandName AS brand_name,
    CAST(product.productRating AS DECIMAL(5,2)) AS product_rating,
    CAST(product.feedbackRating AS DECIMAL(5,2)) AS feedback_rating,
    product.stocks.wb AS stocks_wb, product.stocks.mp AS stocks_mp,
    product.stocks.balanceSum AS balance_sum,
    {s}.openCount AS open_count, {s}.cartCount AS cart_count, {s}.orderCount AS order_count,
    {s}.orderSum AS orders_sum, {s}.buyoutCount AS buyout_count, {s}.buyoutSum AS buyout_sum,
    {s}.cancelCount AS cancel_count, {s}.cancelSum AS cancel_sum,
    CAST({s}.avgPrice AS DECIMAL(12,2)) AS avg_price,
    CAST({s}.avgOrdersCountPerDay AS DECIMAL(10,2)) AS avg_orders_count_per_day,
    CAST({s}.shareOrderPercent AS DECIMAL(10,2)) AS share_order_percent,
    {s}.addToWishlist AS add_to_wish_list,
    CAST(COALESCE({s}.timeToReady.days, 0) AS BIGINT) * 1440
      + CAST(COALESCE({s}.timeToReady.hours, 0) AS BIGINT) * 60
      + CAST(COALESCE({s}.timeToReady.mins, 0) AS BIGINT) AS time_to_ready,
    CAST({s}.localizationPercent AS DECIMAL(10,2)) AS localization_percent,
    TRY_CAST({s}.period."end" AS DATE) AS date,
    strftime(TRY_CAST({s}.period."end" AS DATE), '%m-%Y') AS month,
    NULLIF(regexp_extract(product.vendorCode, 'wild[0-9]+'), '') AS wild,
    TRY_CAST({s}.period.start AS DATE) AS period_start
  FROM funnel_items WHERE {where}"""


_COLS = ", ".join(FUNNEL_COLUMNS)
_NOT_LONG = " AND ".join(
    f"COALESCE(length({c}), 0) <= 255"
    for c in ["account", "vendor_code", "title", "subject_name", "brand_name", "month", "wild"])

FUNNEL_DAILY_ALL_SQL = f"""
WITH flat AS ({_flat_sql("report = 'daily'")}),
good AS (SELECT * FROM flat WHERE {_NOT_LONG}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, nm_id, date
    ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) AS rn FROM good) WHERE rn = 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, date
    ORDER BY orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, account ASC) AS rn2
    FROM latest) WHERE rn2 = 1)
SELECT {_COLS} FROM best"""

FLATTEN_FUNNEL_SQL = f"""
SELECT report, fetched_at, {_COLS} FROM ({_flat_sql()})"""

LOAD_FUNNEL_DAILY_SQL = f"""
WITH flat AS ({_flat_sql("report = 'daily' AND fetched_at < TIMESTAMP '2025-12-30 00:00:00'")}),
good AS (SELECT * FROM flat WHERE {_NOT_LONG}
         AND date BETWEEN DATE '2025-12-01' AND DATE '2025-12-28'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, nm_id, date
    ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) AS rn FROM good) WHERE rn = 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, date
    ORDER BY orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, account ASC) AS rn2
    FROM latest) WHERE rn2 = 1)
SELECT {_COLS} FROM best"""

REPLAY_DAILY_FUNNEL_LOADS_SQL = f"""
WITH flat AS ({_flat_sql("report = 'daily'")}),
good AS (SELECT * FROM flat WHERE {_NOT_LONG}
         AND date BETWEEN DATE '2025-05-06' AND DATE '2025-12-28'
         AND fetched_at < CAST(least(date + 28, DATE '2025-12-29') + 1 AS TIMESTAMP)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, nm_id, date
    ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) AS rn FROM good) WHERE rn = 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, date
    ORDER BY orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, account ASC) AS rn2
    FROM latest) WHERE rn2 = 1)
SELECT {_COLS} FROM best"""

FUNNEL_MONTH_SQL = f"""
WITH flat AS ({_flat_sql("report = 'monthly' AND fetched_at < TIMESTAMP '2025-12-30 00:00:00'")}),
good AS (SELECT * FROM flat WHERE {_NOT_LONG}
         AND period_start >= DATE '2024-12-01' AND period_start < DATE '2026-01-01'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, date, account
    ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) AS rn FROM good) WHERE rn = 1)
SELECT {_COLS} FROM latest"""

LOAD_FUNNEL_MONTH_SQL = FUNNEL_MONTH_SQL

UPSERT_FUNNEL_BATCH_SQL = f"""
WITH flat AS ({_flat_sql("report = 'monthly'")}),
tgt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, date, account
    ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) AS rn FROM flat
    WHERE fetched_at < TIMESTAMP '2025-10-01 00:00:00') WHERE rn = 1),
bat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, date, account
    ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) AS rn FROM flat
    WHERE fetched_at >= TIMESTAMP '2025-10-01 00:00:00') WHERE rn = 1)
SELECT {_COLS} FROM tgt WHERE NOT EXISTS (SELECT 1 FROM bat WHERE bat.nm_id IS NOT DISTINCT FROM tgt.nm_id
    AND bat.date IS NOT DISTINCT FROM tgt.date AND bat.account IS NOT DISTINCT FROM tgt.account)
UNION ALL SELECT {_COLS} FROM bat"""

ORDER_REVENUE_SQL = f"""
SELECT upper(account) AS account, date, CAST(SUM(orders_sum) AS BIGINT) AS orders_sum,
       CAST(SUM(order_count) AS BIGINT) AS order_count
FROM ({FUNNEL_DAILY_ALL_SQL}) GROUP BY 1, 2"""

FUNNEL_CONVERSION_MONTHLY_SQL = f"""
WITH s AS (SELECT nm_id, month, CAST(COALESCE(SUM(open_count), 0) AS BIGINT) AS opens,
    CAST(COALESCE(SUM(cart_count), 0) AS BIGINT) AS carts,
    CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS orders,
    CAST(COALESCE(SUM(buyout_count), 0) AS BIGINT) AS buyouts
  FROM ({FUNNEL_DAILY_ALL_SQL}) GROUP BY 1, 2)
SELECT nm_id, month, opens, carts, orders, buyouts,
  CASE WHEN opens <> 0 THEN carts::DOUBLE / opens END AS cart_rate,
  CASE WHEN carts <> 0 THEN orders::DOUBLE / carts END AS order_rate,
  CASE WHEN orders <> 0 THEN buyouts::DOUBLE / orders END AS buyout_rate
FROM s"""

FUNNEL_MONTH_LATEST_SNAPSHOT_SQL = f"""
SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY nm_id, account, month
    ORDER BY date DESC) AS rk FROM ({FUNNEL_MONTH_SQL})) WHERE rk = 1"""

STOCK_COVER_DAYS_SQL = f"""
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nm_id ORDER BY date DESC)
    AS rk FROM ({FUNNEL_DAILY_ALL_SQL})) WHERE rk = 1)
SELECT nm_id, date, CAST(COALESCE(stocks_wb, 0) + COALESCE(stocks_mp, 0) AS BIGINT) AS stock,
  avg_orders_count_per_day AS pace,
  CASE WHEN avg_orders_count_per_day <> 0 THEN
    (COALESCE(stocks_wb, 0) + COALESCE(stocks_mp, 0))::DOUBLE / avg_orders_count_per_day::DOUBLE END
    AS cover_days
FROM last"""

REPORT_FUNNEL_MONTH_ROLLUP_SQL = f"""
SELECT month, wild, account,
  {", ".join(f"CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}" for c in REPORT_MEASURES)},
  CAST(COALESCE({exact_mean("avg_price", 2)}, 0) AS DECIMAL(12,2)) AS avg_price
FROM ({FUNNEL_DAILY_ALL_SQL}) GROUP BY month, wild, account"""

_ONE_COST_SQL = """(SELECT local_vendor_code, date, CAST(MAX(purchase_price) AS DECIMAL(12,2)) AS purchase_price
    FROM cost_prices GROUP BY local_vendor_code, date)"""

COST_OF_ORDERS_SQL = f"""
SELECT upper(f.account) AS account, f.date,
  CAST(round(SUM(f.order_count * c.purchase_price), 2) AS DECIMAL(18,2)) AS cost_price_orders
FROM ({FUNNEL_DAILY_ALL_SQL}) f LEFT JOIN {_ONE_COST_SQL} c ON c.local_vendor_code = f.wild AND c.date = f.date
GROUP BY 1, 2"""

_YTD_NUMERIC = ["nm_id", "open_count", "cart_count", "order_count", "orders_sum", "buyout_count", "buyout_sum",
                "cancel_count", "cancel_sum", "avg_price", "avg_orders_count_per_day", "add_to_wish_list",
                "localization_percent", "time_to_ready", "stocks_mp", "stocks_wb"]

REPORT_FUNNEL_YTD_ROWS_SQL = f"""
SELECT {", ".join(f"COALESCE({c}, 0) AS {c}" if c in _YTD_NUMERIC else c for c in YTD_COLUMNS)}
FROM ({FUNNEL_MONTH_SQL}) WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-28'"""
