"""Advertising: live campaigns, the campaign registry, spend attribution and performance.

Campaign listings are landed at several fetches, each row carrying the
campaign's status at that time.  Ad charges (``ad_spend``) carry a campaign
id but no account; the account comes from the campaign's statistics rows,
either on the same day or from any day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions import BONUS_PAYMENT_TYPES, account_key, as_date
from sellerlake.operators.dedup import best_per_key, latest_per_key
from sellerlake.operators.relational import number_rows
from sellerlake.operators.tables import SnapshotTable
from sellerlake.schemas import REGISTRY_SCHEMA
from sellerlake.session import fresh_folder
from sellerlake.sources.tables import Tables

# Campaign statuses: 9 active, 11 paused (both live); 7 finished, 8 declined.
LIVE_STATUSES = (9, 11)
REGISTRY_STATUSES = (7, 8, 9, 11)
BATCH_SIZE = 100


def filter_campaigns(campaigns: DataFrame, statuses=LIVE_STATUSES, type_=None, ids=None) -> DataFrame:
    """Campaign rows with one of ``statuses``, optionally of one type and among given ids."""
    out = campaigns.where(F.col("status").isin(list(statuses)))
    if type_ is not None:
        out = out.where(F.col("type") == type_)
    if ids is not None:
        out = out.where(F.col("advert_id").isin(list(ids)))
    return out


def live_campaign_ids(campaigns: DataFrame) -> DataFrame:
    """Each live campaign once, with the account of its latest live listing row.

    The latest row per (campaign, listing) gives the campaign's current status in
    that listing; the campaign is live when any listing shows it active or paused.
    """
    current = latest_per_key(campaigns.select("advert_id", "listing", "fetched_at", "status", "account"),
                             ["advert_id", "listing"], ["fetched_at"])
    live = current.where(F.col("status").isin(list(LIVE_STATUSES)))
    return latest_per_key(live.select("advert_id", "fetched_at", "account"), ["advert_id"],
                          ["fetched_at"]).select("account", "advert_id")


def campaign_day_worklist(live: DataFrame, as_of, days: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per account, its live campaign ids in ascending batches of ``batch_size``, paired with each
    of the ``days`` days before ``as_of``.

    A campaign's batch number is its position among the account's ids, numbered
    with a distributed sort (no account is gathered in one task); each batch
    collects at most ``batch_size`` ids.
    """
    as_of = as_date(as_of)
    numbered = number_rows(live, [F.col("advert_id").asc()], "_pos", partition_by=["account"])
    batched = numbered.withColumn("batch_no", F.floor((F.col("_pos") - 1) / batch_size).cast("int"))
    batches = batched.groupBy("account", "batch_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("advert_id")), lambda x: x.cast("string")),
                     ",").alias("ids"),
        F.count(F.lit(1)).cast("int").alias("campaigns"))
    dates = F.sequence(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of - dt.timedelta(days=1)))
    return batches.select("account", F.explode(dates).alias("date"), "batch_no", "ids", "campaigns")


def collect_campaign_stats(live: DataFrame, stats: DataFrame, as_of, days: int) -> DataFrame:
    """Statistics rows of live campaigns for the ``days`` days before ``as_of``, repeats kept,
    tagged with the live list's account."""
    as_of = as_date(as_of)
    recent = stats.where(F.col("date").between(F.lit(as_of - dt.timedelta(days=days)),
                                               F.lit(as_of - dt.timedelta(days=1))))
    return (recent.drop("account").join(live, "advert_id", "inner")
            .select("advert_id", "account", "date", "views", "clicks", "ctr", "cpc", "spend",
                    "atbs", "orders", "fetched_at"))


def registry_rows(campaigns: DataFrame) -> DataFrame:
    """One registration per campaign: its earliest listing row among the registry statuses,
    the manual listing first on a tie."""
    rows = filter_campaigns(campaigns, REGISTRY_STATUSES)
    rank = [F.col("fetched_at"), (F.col("listing") != "manual"), F.col("listing"),
            F.col("nm_id").isNull(), F.col("nm_id"), F.col("type"), F.col("account")]
    return best_per_key(rows.select("advert_id", "fetched_at", "listing", "nm_id", "type", "account"),
                        ["advert_id"], rank).select("advert_id", "nm_id", "type", "account")


def load_campaign_registry(spark: SparkSession, campaigns: DataFrame, target: str) -> DataFrame:
    """Insert campaigns not yet registered into ``advert_general_info``; existing entries win."""
    table = SnapshotTable(spark, target, REGISTRY_SCHEMA, ["advert_id"])
    table.insert_new(registry_rows(campaigns))
    return table.read()


def attribute_spend_daily(spend: DataFrame, stats: DataFrame) -> DataFrame:
    """Each charge with every distinct upper-cased account of its campaign's statistics that day;
    a charge with none keeps one row with a NULL account."""
    accounts = stats.select("advert_id", "date", account_key("account").alias("account")).distinct()
    return spend.join(accounts, ["advert_id", "date"], "left").select(
        "advert_id", "date", "upd_time", "upd_num", "payment_type", "upd_sum", "camp_name", "account")


def attribute_spend_by_campaign(spend: DataFrame, stats: DataFrame) -> DataFrame:
    """Each charge with every distinct upper-cased account its campaign ever had statistics under."""
    accounts = stats.select("advert_id", account_key("account").alias("account")).distinct()
    return spend.join(accounts, ["advert_id"], "left").select(
        "advert_id", "date", "upd_time", "upd_num", "payment_type", "upd_sum", "camp_name", "account")


def spend_sums(amount: str = "upd_sum", payment: str = "payment_type"):
    """(adv_spend, bonuses): money paid for ads versus bonus or cashback money; an unknown
    payment type counts in neither, 0 when none."""
    is_bonus = F.col(payment).isin(list(BONUS_PAYMENT_TYPES))
    adv = F.sum(F.when(F.col(payment).isNotNull() & ~is_bonus, F.col(amount)))
    bonus = F.sum(F.when(is_bonus, F.col(amount)))
    return (F.coalesce(adv, F.lit(0)).cast("decimal(18,2)").alias("adv_spend"),
            F.coalesce(bonus, F.lit(0)).cast("decimal(18,2)").alias("bonuses"))


def ad_spend_split(attributed: DataFrame) -> DataFrame:
    """Spend and bonuses per account and day of attributed charges (NULL account is a group)."""
    return attributed.groupBy("account", "date").agg(*spend_sums())


def ad_spend_by_product(spend: DataFrame, registry: DataFrame) -> DataFrame:
    """Spend and bonuses per advertised product and day, via the campaign registry."""
    products = registry.where(F.col("nm_id").isNotNull()).select("advert_id", "nm_id")
    return spend.join(products, "advert_id", "inner").groupBy("nm_id", "date").agg(*spend_sums())


def campaign_performance(stats: DataFrame, spend: DataFrame) -> DataFrame:
    """Per campaign: reach, clicks and orders from its statistics, money spent, cost per order."""
    st = (stats.dropDuplicates().groupBy("advert_id")
          .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"),
               F.sum("orders").alias("orders")))
    sp = spend.groupBy("advert_id").agg(spend_sums()[0])
    both = st.join(sp, "advert_id", "full")
    views, clicks, orders = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
                             ("views", "clicks", "orders"))
    adv = F.coalesce(F.col("adv_spend"), F.lit(0)).cast("decimal(18,2)")
    return both.select("advert_id", views.alias("views"), clicks.alias("clicks"),
                       orders.alias("orders"), adv.alias("adv_spend"),
                       F.when(orders != 0, adv.cast("double") / orders.cast("double"))
                       .alias("cost_per_order"))


# ---------------------------------------------------------------------------
# Entry points over a data folder

AS_OF = dt.date(2025, 12, 29)


def run_live_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return live_campaign_ids(Tables(spark, folder).campaigns)


def run_campaign_day_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_day_worklist(live_campaign_ids(Tables(spark, folder).campaigns), AS_OF, 3)


def run_collect_campaign_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return collect_campaign_stats(live_campaign_ids(t.campaigns), t.campaign_stats, AS_OF, 7)


def run_load_campaign_registry(spark: SparkSession, folder: str) -> DataFrame:
    return load_campaign_registry(spark, Tables(spark, folder).campaigns,
                                  fresh_folder(spark, "advert_general_info"))


def run_attribute_spend_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attribute_spend_daily(t.ad_spend, t.campaign_stats)


def run_attribute_spend_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attribute_spend_by_campaign(t.ad_spend, t.campaign_stats)


def run_ad_spend_split(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ad_spend_split(attribute_spend_daily(t.ad_spend, t.campaign_stats))


def run_ad_spend_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ad_spend_by_product(t.ad_spend, registry_rows(t.campaigns))


def run_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return campaign_performance(t.campaign_stats, t.ad_spend)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

LIVE_CAMPAIGN_IDS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advert_id, listing
    ORDER BY fetched_at DESC) AS rk FROM campaigns) WHERE rk = 1),
live AS (SELECT * FROM cur WHERE status IN (9, 11))
SELECT account, advert_id FROM (SELECT *, row_number() OVER (PARTITION BY advert_id
    ORDER BY fetched_at DESC) AS rk2 FROM live) WHERE rk2 = 1"""

CAMPAIGN_DAY_WORKLIST_SQL = f"""
WITH live AS ({LIVE_CAMPAIGN_IDS_SQL}),
pos AS (SELECT account, advert_id,
    CAST((row_number() OVER (PARTITION BY account ORDER BY advert_id) - 1) // 100 AS INTEGER) AS batch_no
    FROM live),
b AS (SELECT account, batch_no, string_agg(CAST(advert_id AS VARCHAR), ',' ORDER BY advert_id) AS ids,
    CAST(count(*) AS INTEGER) AS campaigns FROM pos GROUP BY account, batch_no)
SELECT account, CAST(d.date AS DATE) AS date, batch_no, ids, campaigns
FROM b, (SELECT unnest(range(DATE '2025-12-26', DATE '2025-12-29', INTERVAL 1 DAY)) AS date) d"""

COLLECT_CAMPAIGN_STATS_SQL = f"""
WITH live AS ({LIVE_CAMPAIGN_IDS_SQL})
SELECT s.advert_id, l.account, s.date, s.views, s.clicks, s.ctr, s.cpc, s.spend, s.atbs, s.orders,
       s.fetched_at
FROM campaign_stats s JOIN live l ON l.advert_id = s.advert_id
WHERE s.date BETWEEN DATE '2025-12-22' AND DATE '2025-12-28'"""

REGISTRY_ROWS_SQL = """
SELECT advert_id, nm_id, type, account FROM (SELECT *, row_number() OVER (PARTITION BY advert_id
    ORDER BY fetched_at, CASE WHEN listing = 'manual' THEN 0 ELSE 1 END, listing,
             nm_id NULLS LAST, type, account) AS rk
  FROM campaigns WHERE status IN (7, 8, 9, 11)) WHERE rk = 1"""

LOAD_CAMPAIGN_REGISTRY_SQL = REGISTRY_ROWS_SQL

ATTRIBUTE_SPEND_DAILY_SQL = """
SELECT sp.advert_id, sp.date, sp.upd_time, sp.upd_num, sp.payment_type, sp.upd_sum, sp.camp_name,
       a.account
FROM ad_spend sp LEFT JOIN (SELECT DISTINCT advert_id, date, upper(account) AS account
    FROM campaign_stats) a ON a.advert_id = sp.advert_id AND a.date = sp.date"""

ATTRIBUTE_SPEND_BY_CAMPAIGN_SQL = """
SELECT sp.advert_id, sp.date, sp.upd_time, sp.upd_num, sp.payment_type, sp.upd_sum, sp.camp_name,
       a.account
FROM ad_spend sp LEFT JOIN (SELECT DISTINCT advert_id, upper(account) AS account
    FROM campaign_stats) a ON a.advert_id = sp.advert_id"""

_SPEND_SUMS_SQL = """
  CAST(COALESCE(SUM(CASE WHEN payment_type IS NOT NULL AND payment_type NOT IN ('Бонусы', 'Кэшбэк')
       THEN upd_sum END), 0) AS DECIMAL(18,2)) AS adv_spend,
  CAST(COALESCE(SUM(CASE WHEN payment_type IN ('Бонусы', 'Кэшбэк') THEN upd_sum END), 0)
       AS DECIMAL(18,2)) AS bonuses"""

AD_SPEND_SPLIT_SQL = f"""
SELECT account, date, {_SPEND_SUMS_SQL} FROM ({ATTRIBUTE_SPEND_DAILY_SQL}) GROUP BY account, date"""

AD_SPEND_SPLIT_BY_CAMPAIGN_SQL = f"""
SELECT account, date, {_SPEND_SUMS_SQL} FROM ({ATTRIBUTE_SPEND_BY_CAMPAIGN_SQL}) GROUP BY account, date"""

AD_SPEND_BY_PRODUCT_SQL = f"""
SELECT r.nm_id, sp.date, {_SPEND_SUMS_SQL.replace("payment_type", "sp.payment_type").replace("upd_sum", "sp.upd_sum")}
FROM ad_spend sp JOIN ({REGISTRY_ROWS_SQL}) r ON r.advert_id = sp.advert_id
WHERE r.nm_id IS NOT NULL GROUP BY r.nm_id, sp.date"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH st AS (SELECT advert_id, SUM(views) AS views, SUM(clicks) AS clicks, SUM(orders) AS orders
    FROM (SELECT DISTINCT * FROM campaign_stats) GROUP BY advert_id),
sp AS (SELECT advert_id, {_SPEND_SUMS_SQL} FROM ad_spend GROUP BY advert_id),
b AS (SELECT COALESCE(st.advert_id, sp.advert_id) AS advert_id,
    CAST(COALESCE(views, 0) AS BIGINT) AS views, CAST(COALESCE(clicks, 0) AS BIGINT) AS clicks,
    CAST(COALESCE(orders, 0) AS BIGINT) AS orders,
    CAST(COALESCE(adv_spend, 0) AS DECIMAL(18,2)) AS adv_spend
  FROM st FULL JOIN sp ON st.advert_id = sp.advert_id)
SELECT advert_id, views, clicks, orders, adv_spend,
  CASE WHEN orders <> 0 THEN adv_spend::DOUBLE / orders::DOUBLE END AS cost_per_order FROM b"""
