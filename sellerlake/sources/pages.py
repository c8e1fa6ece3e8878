"""Readers of raw API pages landed as JSON files.

Each API response is landed as one JSON document with an envelope
``{"fetched_at": "...", "page": <n>, <response fields>}`` under
``<root>/account=<name>/[<request folders>/]``, either one page per line
(JSON Lines, splittable, the default) or one page per file
(``multi_line=True``).  The readers are distributed scans with an explicit
schema (no inference pass), partition discovery for the account and request
parameters, and ``posexplode`` for an item's position in its page.  Settlement
lines, unified campaign listings and campaign statistics may also be landed as the
plain arrays that the API sends.

Typed leaf fields are read as the API sends them.  A page that is blank,
not JSON, or an error document yields no rows: with ``PERMISSIVE`` mode such
a file becomes one all-NULL row, which the item explode then drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.schemas import _schema

PRODUCT_TYPE = T.StructType([
    T.StructField("nmId", T.LongType()), T.StructField("vendorCode", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("subjectId", T.LongType()),
    T.StructField("subjectName", T.StringType()), T.StructField("brandName", T.StringType()),
    T.StructField("productRating", T.DoubleType()), T.StructField("feedbackRating", T.DoubleType()),
    T.StructField("stocks", T.StructType([T.StructField("wb", T.LongType()),
                                          T.StructField("mp", T.LongType()),
                                          T.StructField("balanceSum", T.LongType())])),
])


def _selected_type() -> T.StructType:
    return T.StructType([
        T.StructField("period", T.StructType([T.StructField("start", T.StringType()),
                                              T.StructField("end", T.StringType())])),
        *[T.StructField(n, T.LongType()) for n in ("openCount", "cartCount", "orderCount", "orderSum",
                                                   "buyoutCount", "buyoutSum", "cancelCount", "cancelSum")],
        T.StructField("avgPrice", T.DoubleType()), T.StructField("avgOrdersCountPerDay", T.DoubleType()),
        T.StructField("shareOrderPercent", T.DoubleType()), T.StructField("addToWishlist", T.LongType()),
        T.StructField("timeToReady", T.StructType([T.StructField("days", T.IntegerType()),
                                                   T.StructField("hours", T.IntegerType()),
                                                   T.StructField("mins", T.IntegerType())])),
        T.StructField("localizationPercent", T.DoubleType()),
    ])


STATISTIC_TYPE = T.StructType([T.StructField("selected", _selected_type())])

FUNNEL_PAGE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("data", T.StructType([T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("product", PRODUCT_TYPE), T.StructField("statistic", STATISTIC_TYPE)])))])),
])


MULTI_LINE_CONF = "spark.sellerlake.pages.multiLine"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    multi_line = spark.conf.get(MULTI_LINE_CONF, "false").lower() == "true"
    return (spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE")
            .option("basePath", path).json(path))


def _read_lists(spark: SparkSession, path: str, schema: T.StructType, items: str) -> DataFrame:
    """Pages of endpoints that answer with a plain array, landed with an envelope or as they came.

    A plain array becomes the column ``items`` of page 1, fetched when its file was written.
    """
    whole = spark.conf.get(MULTI_LINE_CONF, "false").lower() == "true"
    pages = spark.read.option("wholetext", whole).option("basePath", path).text(path)
    is_list = F.col("value").rlike(r"^\s*\[")
    written = F.col("_metadata.file_modification_time").cast("string")
    parsed = pages.select(
        *[c for c in pages.columns if c != "value"], F.when(is_list, written).alias("_written"),
        F.when(is_list, F.from_json("value", schema[items].dataType)).alias("_list"),
        F.when(~is_list, F.from_json("value", schema)).alias("_page"))
    plain = {items: F.col("_list"), "fetched_at": F.col("_written"), "page": F.when(F.col("_written").isNotNull(), 1)}
    fields = [F.coalesce(F.col("_page")[name], plain[name]) if name in plain else F.col("_page")[name]
              for name in schema.fieldNames()]
    return parsed.select(*[c for c in parsed.columns if c not in ("_written", "_list", "_page")],
                         *[field.alias(name) for field, name in zip(fields, schema.fieldNames())])


def _fetch_time(c):
    return c.try_cast("timestamp_ntz")


def scan_funnel_pages(spark: SparkSession, path: str) -> DataFrame:
    """One funnel item row per product in every landed funnel page, with account, report kind,
    fetch time, page number and position in the page.  Empty pages add nothing."""
    pages = _read(spark, path, FUNNEL_PAGE_SCHEMA)
    items = pages.select("account", "report", _fetch_time(F.col("fetched_at")).alias("fetched_at"),
                         F.col("page").alias("page_no"),
                         F.posexplode("data.products").alias("item_pos", "item"))
    return items.select("account", "report", "fetched_at", "page_no", "item_pos",
                        F.col("item.product").alias("product"), F.col("item.statistic").alias("statistic"))


def settlement_page_schema(line_schema: T.StructType) -> T.StructType:
    """A settlement page: an array of lines, or an error document."""
    return T.StructType([
        T.StructField("fetched_at", T.StringType()), T.StructField("page", T.IntegerType()),
        T.StructField("errors", T.StringType()),
        T.StructField("lines", T.ArrayType(line_schema)),
    ])


def scan_settlement_pages(spark: SparkSession, path: str, line_schema: T.StructType) -> DataFrame:
    """Raw settlement lines with account, fetch time, page and position.

    Error pages yield one row carrying the error text and NULL fields, so
    failed fetches stay visible; blank and malformed pages yield nothing.
    """
    pages = _read_lists(spark, path, settlement_page_schema(line_schema), "lines")
    no_line = F.array(F.lit(None).cast(line_schema))
    lines = pages.select("account", _fetch_time(F.col("fetched_at")).alias("fetched_at"), F.col("page").alias("page_no"), "errors",
                         F.posexplode(F.when(F.col("errors").isNotNull(), no_line).otherwise(F.col("lines"))).alias("line_pos", "line"))
    return lines.select("account", "fetched_at", "page_no", "line_pos", "errors", "line.*")


CARD_TYPE = _schema(
    "nmID bigint, imtID bigint, vendorCode string, subjectID bigint, subjectName string, "
    "brand string, title string, updatedAt string")
CHARACTERISTIC_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType())]))


def card_page_schema() -> T.StructType:
    card = T.StructType(CARD_TYPE.fields + [T.StructField("characteristics", CHARACTERISTIC_TYPE)])
    return T.StructType([
        T.StructField("fetched_at", T.StringType()), T.StructField("page", T.IntegerType()),
        T.StructField("cards", T.ArrayType(card)),
        T.StructField("cursor", T.StructType([T.StructField("updatedAt", T.StringType()),
                                              T.StructField("nmID", T.LongType()),
                                              T.StructField("total", T.LongType())])),
    ])


def scan_card_pages(spark: SparkSession, path: str) -> DataFrame:
    """One card row per product in every landed cursor page, with attributes and fetch time."""
    pages = _read(spark, path, card_page_schema())
    cards = pages.select("account", _fetch_time(F.col("fetched_at")).alias("fetched_at"),
                         F.col("page").alias("page_no"), F.explode("cards").alias("c"))
    return cards.select(F.col("c.nmID").alias("nm_id"), "account", F.col("c.imtID").alias("imt_id"),
                        F.col("c.vendorCode").alias("vendor_code"), F.col("c.subjectID").alias("subject_id"),
                        F.col("c.subjectName").alias("subject_name"), "c.brand", "c.title", "c.characteristics",
                        _fetch_time(F.col("c.updatedAt")).alias("updated_at"), "fetched_at", "page_no")


UNIFIED_PAGE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("adverts", T.ArrayType(T.StructType([
        T.StructField("advertId", T.LongType()), T.StructField("nmId", T.LongType()),
        T.StructField("name", T.StringType())]))),
])
MANUAL_PAGE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("adverts", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("status", T.IntegerType()),
        T.StructField("type", T.IntegerType()), T.StructField("nmId", T.LongType()),
        T.StructField("name", T.StringType())]))),
])


def scan_campaigns(spark: SparkSession, unified_path: str, manual_path: str) -> DataFrame:
    """Unified campaign rows from both listing shapes.

    Unified-bid listings are requested per status and type, so those land as
    ``status=``/``type=`` folders; manual-bid listings carry them per campaign.
    """
    unified = _read_lists(spark, unified_path, UNIFIED_PAGE_SCHEMA, "adverts")
    u = unified.select("account", F.col("status").cast("int").alias("status"),
                       F.col("type").cast("int").alias("type"),
                       _fetch_time(F.col("fetched_at")).alias("fetched_at"), F.explode("adverts").alias("a"))
    u = u.select(F.col("a.advertId").alias("advert_id"), "account", F.lit("unified").alias("listing"),
                 "status", "type", F.col("a.nmId").alias("nm_id"), F.col("a.name").alias("name"), "fetched_at")
    manual = _read(spark, manual_path, MANUAL_PAGE_SCHEMA)
    m = manual.select("account", _fetch_time(F.col("fetched_at")).alias("fetched_at"),
                      F.explode("adverts").alias("a"))
    m = m.select(F.col("a.id").alias("advert_id"), "account", F.lit("manual").alias("listing"),
                 F.col("a.status").alias("status"), F.col("a.type").alias("type"),
                 F.col("a.nmId").alias("nm_id"), F.col("a.name").alias("name"), "fetched_at")
    return u.unionByName(m)


STATS_PAGE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stats", T.ArrayType(_schema(
        "advertId bigint, date string, views bigint, clicks bigint, ctr double, cpc double, "
        "spend double, atbs bigint, orders bigint"))),
])


def scan_campaign_stats(spark: SparkSession, path: str) -> DataFrame:
    """Statistics rows from pages landed per account, one page per requested day (the
    envelope's ``date``); a null or empty page (no statistics that day) adds nothing."""
    pages = _read_lists(spark, path, STATS_PAGE_SCHEMA, "stats")
    rows = pages.select("account", F.col("date").try_cast("date").alias("requested"),
                        _fetch_time(F.col("fetched_at")).alias("fetched_at"), F.explode("stats").alias("s"))
    return rows.select(F.col("s.advertId").alias("advert_id"), "account",
                       F.coalesce(F.col("s.date").try_cast("date"), F.col("requested")).alias("date"),
                       "s.views", "s.clicks", "s.ctr", "s.cpc", "s.spend", "s.atbs", "s.orders", "fetched_at")


ORDER_DUMP_SCHEMA = _schema(
    "account string, order_id bigint, supply_id string, srid string, nm_id bigint, supplier_article string, "
    "date date, last_change_date timestamp_ntz, price_with_disc decimal(12,2), is_cancel boolean")


def scan_order_dump(spark: SparkSession, path: str) -> DataFrame:
    """Typed order rows from JSON dumps of the order feed, one plain array of orders per file."""
    return spark.read.schema(ORDER_DUMP_SCHEMA).option("multiLine", True).json(path)
